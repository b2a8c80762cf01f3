WITH cells AS (
    SELECT 'web' AS raw_table, *
    FROM web_companies UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE ingested_at))
    UNION ALL
    SELECT 'register', *
    FROM register_entities UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE ingested_at))
)
SELECT
    raw_table,
    column_name,
    date_trunc('month', ingested_at)::DATE AS load_month,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    avg(length(cell)) AS mean_length
FROM cells
GROUP BY ALL
