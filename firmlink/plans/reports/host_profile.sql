SELECT
    host,
    count(DISTINCT url_normalized) AS page_count,
    count(DISTINCT name_normalized) AS title_count,
    count(DISTINCT url_normalized) FILTER (abn IS NOT NULL) AS matched_pages,
    count(DISTINCT abn) AS abn_count,
    abn_count >= 10 AS is_directory
FROM web_survivors
LEFT JOIN register_survivors USING (name_normalized)
GROUP BY host
