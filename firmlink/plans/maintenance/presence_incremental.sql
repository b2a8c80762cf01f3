SELECT
    abn,
    name_normalized,
    url_normalized,
    date_trunc('month', greatest(r.ingested_at, w.ingested_at, TIMESTAMP '2025-01-01'))::DATE AS added_month
FROM register_survivors AS r
JOIN web_survivors AS w USING (name_normalized)
