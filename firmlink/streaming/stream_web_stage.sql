SELECT
    url_normalized,
    name_normalized AS company_name_normalized,
    count(*) AS row_count,
    min(ingested_at) AS first_seen_at,
    max(ingested_at) AS last_seen_at
FROM flagged_web
WHERE is_kept
GROUP BY url_normalized, name_normalized
