-- Without auto_id, which may come in any order.
SELECT * EXCLUDE (name_normalized, start_day) REPLACE (TIMESTAMP '2025-06-30' AS ingested_at)
FROM register_survivors
