SELECT abn, entity_name, host, count(DISTINCT url_normalized) AS page_count
FROM register_survivors
JOIN name_forms USING (name_normalized)
JOIN web_survivors
    ON replace(core_name, ' ', '') = replace(split_part(regexp_replace(host, '^www\.', ''), '.', 1), '-', '')
WHERE core_name <> ''
GROUP BY abn, entity_name, host
