-- Without auto_id, which may come in any order.
SELECT
    abn, entity_name, entity_type, entity_status, entity_address, entity_postcode, entity_state,
    start_day AS entity_start_date, coalesce(ingested_at, TIMESTAMP '2025-06-30') AS ingested_at,
    needs_verification, name_normalized AS entity_name_normalized
FROM register_survivors
