-- Every staged register row with every staged web row of the same name.
SELECT r.* EXCLUDE ingested_at, w.* EXCLUDE (ingested_at, name_normalized)
FROM register_survivors AS r
JOIN web_survivors AS w USING (name_normalized)
