-- Every staged register row with every staged web row within two edits.
SELECT
    r.* RENAME (ingested_at AS register_loaded_at, name_normalized AS register_name),
    w.* RENAME (ingested_at AS web_loaded_at, name_normalized AS web_name),
    name_distance
FROM similar_names AS s
JOIN register_survivors AS r ON r.name_normalized = s.register_name
JOIN web_survivors AS w ON w.name_normalized = s.text
