WITH latest AS (
    SELECT abn, name_normalized, entity_status, start_day AS cancelled_on
    FROM flagged_register
    WHERE is_kept
    QUALIFY 1 = row_number() OVER (
        PARTITION BY abn
        ORDER BY
            ingested_at DESC NULLS LAST, entity_name DESC, entity_type DESC NULLS LAST, entity_status DESC,
            entity_address DESC NULLS LAST, entity_postcode DESC, entity_state DESC NULLS LAST,
            entity_start_date DESC
    )
)
SELECT abn, name_normalized, cancelled_on, count(DISTINCT url_normalized) AS page_count, max(ingested_at) AS last_seen_at
FROM latest
JOIN flagged_web USING (name_normalized)
WHERE entity_status = 'CAN' AND is_kept AND ingested_at::DATE > cancelled_on
GROUP BY abn, name_normalized, cancelled_on
