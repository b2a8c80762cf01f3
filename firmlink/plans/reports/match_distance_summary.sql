WITH thresholds(max_distance) AS (VALUES (0), (1), (2)),
covered AS (
    SELECT *, count(DISTINCT abn) OVER (PARTITION BY max_distance, url, company_name) AS businesses
    FROM likely_pairs JOIN thresholds ON name_distance <= max_distance
)
SELECT
    max_distance,
    count(abn) AS pair_count,
    count(DISTINCT abn) AS abn_count,
    count(DISTINCT (url, company_name)) FILTER (businesses > 0) AS page_count,
    count(DISTINCT (url, company_name)) FILTER (businesses > 1) AS ambiguous_pages
FROM thresholds
LEFT JOIN covered USING (max_distance)
GROUP BY max_distance
