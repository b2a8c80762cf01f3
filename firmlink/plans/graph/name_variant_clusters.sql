WITH RECURSIVE links(a, b) AS MATERIALIZED (
    SELECT DISTINCT unnest([register_name, web_name]), unnest([web_name, register_name]) FROM likely_pairs
),
reached(origin, name_normalized) AS (
    SELECT name_normalized, name_normalized FROM name_forms
    UNION
    SELECT origin, b FROM reached JOIN links ON a = name_normalized AND b > origin
)
SELECT name_normalized, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY name_normalized
