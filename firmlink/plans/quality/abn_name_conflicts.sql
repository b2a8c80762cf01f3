SELECT abn, entity_name, entity_status, count(*) OVER (PARTITION BY abn) AS name_count
FROM register_survivors
QUALIFY name_count > 1
