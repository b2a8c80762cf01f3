SELECT DISTINCT url_normalized, name_normalized, ingested_at AS seen_at, abn, version_no, entity_status
FROM flagged_web
JOIN register_history USING (name_normalized)
WHERE is_kept AND valid_from <= ingested_at AND (valid_to IS NULL OR valid_to > ingested_at)
