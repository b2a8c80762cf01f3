-- Without auto_id, whose values are open.
SELECT
    url, company_name, industry, url_normalized, name_normalized AS company_name_normalized,
    if(ingested_at >= TIMESTAMP '2025-06-01', 2, 1) AS load_no
FROM web_survivors
