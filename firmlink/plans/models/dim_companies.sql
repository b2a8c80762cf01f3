SELECT
    abn, entity_name, entity_type, entity_status, entity_address, entity_postcode, entity_state,
    entity_start_date, TIMESTAMP '2025-06-30' AS abr_ingested_at,
    url, industry, TIMESTAMP '2025-06-30' AS web_ingested_at
FROM exact_pairs
