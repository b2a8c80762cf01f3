WITH days(day) AS (VALUES (DATE '2025-04-01'), (DATE '2025-06-30')),
businesses AS (
    SELECT day, abn, first(name_normalized ORDER BY ingested_at DESC, name_normalized DESC) AS name
    FROM flagged_register JOIN days ON is_kept AND ingested_at < day
    GROUP BY day, abn
),
addresses AS (
    SELECT day, url_normalized, first(name_normalized ORDER BY ingested_at DESC, name_normalized DESC) AS name
    FROM flagged_web JOIN days ON is_kept AND ingested_at < day
    GROUP BY day, url_normalized
)
SELECT
    abn,
    url_normalized,
    arg_max(name, day) AS name_normalized,
    CASE
        WHEN min(day) = DATE '2025-06-30' THEN 'inserted'
        WHEN max(day) = DATE '2025-04-01' THEN 'deleted'
        WHEN min(name) <> max(name) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM businesses JOIN addresses USING (day, name)
GROUP BY abn, url_normalized
