-- The staged web rows with their keys, their host and their own load time.
SELECT
    url, trim(company_name, ' ') AS company_name, trim(industry, ' ') AS industry, ingested_at,
    url_normalized, name_normalized, host
FROM flagged_web AS raw
WHERE is_kept
QUALIFY 1 = row_number() OVER (
    PARTITION BY url_normalized, name_normalized
    ORDER BY ingested_at NULLS FIRST, url, raw.company_name, raw.industry NULLS FIRST
)
