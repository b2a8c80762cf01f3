SELECT
    host,
    count(*) AS record_count,
    count(*) FILTER (contains(url, '.au') AND host NOT LIKE '%.au.example') AS loose_only,
    count(*) FILTER (NOT contains(url, '.au') AND host LIKE '%.au.example') AS strict_only
FROM (SELECT url, lower(split_part(split_part(url, '://', 2), '/', 1)) AS host FROM parsed_records)
WHERE url IS NOT NULL
GROUP BY host
HAVING loose_only + strict_only > 0
