-- Each register name with each title, piece of a title and register name within two edits.
-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
WITH texts AS (
    SELECT text, regexp_replace(text, '[^[:ascii:]]', '?', 'g') AS rough
    FROM (
        SELECT name_normalized AS text FROM register_survivors
        UNION SELECT name_normalized FROM web_survivors
        UNION SELECT piece FROM title_pieces
    )
),
near AS (
    SELECT a.text AS register_name, b.text, list_distinct(string_split(a.text || b.text, '')) AS alphabet
    FROM texts AS a
    JOIN texts AS b ON length(b.text) BETWEEN length(a.text) - 2 AND length(a.text) + 2
    WHERE a.text IN (SELECT name_normalized FROM register_survivors) AND levenshtein(a.rough, b.rough) <= 2
)
SELECT
    register_name,
    text,
    levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(register_name, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(text, '')], '')
    )::INTEGER AS name_distance
FROM near
WHERE name_distance <= 2
