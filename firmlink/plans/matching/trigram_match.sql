WITH sets AS (
    SELECT *, list_distinct([name_normalized[i:i + 2] FOR i IN range(1, length(name_normalized) - 1)]) AS trigrams
    FROM name_forms
),
entries AS (SELECT name_normalized, is_register, is_web, len(trigrams) AS size, unnest(trigrams) AS trigram FROM sets)
SELECT
    a.name_normalized AS register_name,
    b.name_normalized AS web_name,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM entries AS a
JOIN entries AS b USING (trigram)
WHERE a.is_register AND b.is_web AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
GROUP BY register_name, web_name, a.size, b.size
HAVING similarity >= 0.8
