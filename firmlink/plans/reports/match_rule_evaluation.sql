-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
WITH verdicts AS (
    SELECT
        lower(trim(entity_name, ' ')) AS name,
        lower(trim(company_name, ' ')) AS title,
        first(is_match ORDER BY reviewed_at DESC, review_id DESC) AS is_match
    FROM match_reviews
    WHERE is_match IS NOT NULL
    GROUP BY abn, name, lower(trim(url, ' ')), title
),
measured AS (
    SELECT
        is_match,
        list_distinct(string_split(name || title, '')) AS alphabet,
        levenshtein(
            coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(name, '')], ''), ''),
            coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(title, '')], ''), '')
        ) AS distance
    FROM verdicts
)
SELECT
    max_distance,
    count(*) FILTER (distance <= max_distance AND is_match) AS true_positives,
    count(*) FILTER (distance <= max_distance AND NOT is_match) AS false_positives,
    count(*) FILTER (distance > max_distance AND is_match) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM (VALUES (0), (1), (2), (3), (4), (5)) AS thresholds(max_distance)
LEFT JOIN measured ON true
GROUP BY max_distance
