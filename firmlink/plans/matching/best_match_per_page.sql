WITH closest AS (
    SELECT url, company_name, abn, name_distance
    FROM likely_pairs
    QUALIFY name_distance = min(name_distance) OVER (PARTITION BY url, company_name)
)
SELECT
    url,
    company_name,
    CASE count(DISTINCT abn) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
    CASE count(DISTINCT abn) WHEN 1 THEN min(abn) END AS abn,
    min(name_distance) AS best_distance,
    count(DISTINCT abn) AS candidate_count
FROM web_survivors
LEFT JOIN closest USING (url, company_name)
GROUP BY url, company_name
