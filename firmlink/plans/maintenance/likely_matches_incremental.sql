SELECT
    abn, entity_name, url, company_name, name_distance,
    CASE
        WHEN register_loaded_at >= TIMESTAMP '2025-06-01' AND web_loaded_at >= TIMESTAMP '2025-06-01' THEN 'both'
        WHEN register_loaded_at >= TIMESTAMP '2025-06-01' THEN 'register'
        WHEN web_loaded_at >= TIMESTAMP '2025-06-01' THEN 'web'
    END AS new_side
FROM likely_pairs
WHERE new_side IS NOT NULL
