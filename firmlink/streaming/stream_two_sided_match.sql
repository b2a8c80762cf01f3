SELECT DISTINCT
    abn, name_normalized, url_normalized, r.ingested_at AS abr_ingested_at, w.ingested_at AS web_ingested_at
FROM flagged_register AS r
JOIN flagged_web AS w USING (name_normalized)
WHERE r.is_kept AND w.is_kept
    AND w.ingested_at BETWEEN r.ingested_at - INTERVAL 14 DAY AND r.ingested_at + INTERVAL 14 DAY
