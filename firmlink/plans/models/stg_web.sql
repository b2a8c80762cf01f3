-- Without auto_id, which may come in any order.
SELECT
    url, company_name, industry, TIMESTAMP '2025-06-30' AS ingested_at,
    url_normalized, name_normalized AS company_name_normalized
FROM web_survivors
