SELECT abn, entity_name, url, company_name, core_name
FROM (SELECT * FROM register_survivors JOIN name_forms USING (name_normalized))
JOIN (SELECT * FROM web_survivors JOIN name_forms USING (name_normalized)) USING (core_name)
WHERE core_name <> ''
