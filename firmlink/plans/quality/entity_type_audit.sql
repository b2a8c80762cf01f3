WITH used AS (SELECT lower(trim(entity_type, ' ')) AS name FROM register_entities),
listed AS (SELECT lower(trim(type_name, ' ')) AS name, type_name FROM entity_types)
SELECT *, known_ignoring_case IS FALSE AS needs_verification
FROM (
    SELECT
        t.name AS entity_type,
        (SELECT count(*) FROM used WHERE used.name IS NOT DISTINCT FROM t.name) AS row_count,
        if(t.name IS NULL, NULL, t.name IN (SELECT name FROM listed)) AS known_ignoring_case,
        if(t.name IS NULL, NULL, t.name IN (SELECT type_name FROM listed)) AS known_as_written
    FROM (SELECT name FROM used UNION SELECT name FROM listed) AS t
)
