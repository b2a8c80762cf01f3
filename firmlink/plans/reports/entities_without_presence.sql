SELECT abn, entity_name, entity_type, entity_postcode, entity_state
FROM register_survivors
WHERE entity_status = 'ACT' AND abn NOT IN (SELECT abn FROM likely_pairs)
