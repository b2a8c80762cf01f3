WITH phrases AS (SELECT *, ' ' || array_to_string(words, ' ') || ' ' AS phrase FROM name_forms),
mentions AS (
    SELECT
        a.name_normalized AS register_name,
        b.name_normalized AS web_name,
        len(string_split(b.phrase[:strpos(b.phrase, a.phrase)], ' ')) - 1 AS first_word_no
    FROM phrases AS a
    JOIN phrases AS b ON contains(b.phrase, a.phrase)
    WHERE a.is_register AND len(a.words) >= 2 AND b.is_web
)
SELECT abn, entity_name, url, company_name, first_word_no::INTEGER AS first_word_no
FROM mentions
JOIN register_survivors AS r ON r.name_normalized = register_name
JOIN web_survivors AS w ON w.name_normalized = web_name
