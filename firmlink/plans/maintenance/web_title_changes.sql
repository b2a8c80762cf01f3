WITH loads AS (
    SELECT url_normalized, ingested_at, max(name_normalized) AS title
    FROM flagged_web
    WHERE is_kept AND ingested_at IS NOT NULL
    GROUP BY url_normalized, ingested_at
)
SELECT
    url_normalized,
    ingested_at AS changed_at,
    lag(title) OVER in_order AS old_name,
    title AS new_name,
    lag(ingested_at) OVER in_order AS previous_seen_at
FROM loads
WINDOW in_order AS (PARTITION BY url_normalized ORDER BY ingested_at)
QUALIFY old_name <> new_name
