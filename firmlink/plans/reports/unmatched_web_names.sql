SELECT name_normalized AS company_name_normalized, count(*) AS page_count, count(DISTINCT host) AS host_count
FROM web_survivors
WHERE name_normalized NOT IN (SELECT web_name FROM likely_pairs)
GROUP BY name_normalized
