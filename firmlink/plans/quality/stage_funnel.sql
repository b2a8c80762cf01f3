SELECT
    'web' AS raw_table,
    (SELECT count(*) FROM web_companies) AS raw_rows,
    (SELECT count(*) FROM flagged_web WHERE is_kept) AS valid_rows,
    (SELECT count(*) FROM web_survivors) AS staged_rows,
    count(DISTINCT (url, company_name)) AS likely_rows,
    count(DISTINCT (url, company_name)) FILTER (name_distance = 0) AS exact_rows
FROM likely_pairs
UNION ALL
SELECT
    'register',
    (SELECT count(*) FROM register_entities),
    (SELECT count(*) FROM flagged_register WHERE is_kept),
    (SELECT count(*) FROM register_survivors),
    count(DISTINCT (abn, entity_name)),
    count(DISTINCT (abn, entity_name)) FILTER (name_distance = 0)
FROM likely_pairs
