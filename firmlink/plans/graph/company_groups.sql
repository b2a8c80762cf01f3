WITH RECURSIVE links AS (
    SELECT *
    FROM (SELECT DISTINCT abn, host FROM exact_pairs WHERE host <> '')
    QUALIFY count(*) OVER (PARTITION BY host) < 10 AND count(*) OVER (PARTITION BY abn) < 10
),
reached(abn, other) AS (
    SELECT abn, abn FROM exact_pairs
    UNION
    SELECT reached.abn, b.abn FROM reached JOIN links AS a ON a.abn = other JOIN links AS b USING (host)
)
SELECT abn, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY abn
