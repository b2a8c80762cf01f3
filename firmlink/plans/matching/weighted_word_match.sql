WITH entries AS (SELECT name_normalized, is_register, is_web, unnest(list_distinct(words)) AS word FROM name_forms),
weighted AS (
    SELECT *, ln((SELECT count(*) FROM name_forms) / count(*) OVER (PARTITION BY word)) ** 2 AS mass FROM entries
),
vectors AS (SELECT *, sqrt(sum(mass) OVER (PARTITION BY name_normalized)) AS norm FROM weighted)
SELECT a.name_normalized AS register_name, b.name_normalized AS web_name, sum(a.mass / a.norm / b.norm) AS score
FROM vectors AS a
JOIN vectors AS b USING (word)
WHERE a.is_register AND b.is_web AND a.norm > 0 AND b.norm > 0
GROUP BY register_name, web_name
HAVING score >= 0.8
