WITH loads AS (
    SELECT abn, ingested_at, max([name_normalized, entity_status, entity_postcode]) AS details
    FROM flagged_register
    WHERE is_kept AND ingested_at IS NOT NULL
    GROUP BY abn, ingested_at
),
starts AS (
    SELECT *
    FROM loads
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY abn ORDER BY ingested_at)
)
SELECT
    abn,
    (row_number() OVER in_order)::INTEGER AS version_no,
    details[1] AS name_normalized,
    details[2] AS entity_status,
    details[3] AS entity_postcode,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY abn ORDER BY ingested_at)
