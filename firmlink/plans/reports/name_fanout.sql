SELECT
    name_normalized,
    count(DISTINCT abn) AS abn_count,
    count(DISTINCT url) AS page_count,
    count(DISTINCT host) AS host_count,
    count(*) AS pair_count,
    count(*) / (SELECT count(*) FROM exact_pairs) AS pair_share
FROM exact_pairs
GROUP BY name_normalized
HAVING abn_count > 1 OR host_count > 1
