SELECT
    abn,
    name_normalized,
    count(*) AS row_count,
    count(DISTINCT entity_status) AS status_count,
    count(DISTINCT entity_postcode) AS postcode_count,
    count(DISTINCT lower(trim(entity_type, ' '))) AS type_count,
    count(DISTINCT lower(trim(entity_state, ' '))) AS state_count,
    count(DISTINCT start_day) AS start_date_count
FROM flagged_register
WHERE is_kept
GROUP BY abn, name_normalized
HAVING greatest(status_count, postcode_count, type_count, state_count, start_date_count) > 1
