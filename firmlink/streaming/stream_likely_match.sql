SELECT abn, entity_name, url_normalized, web_name AS company_name_normalized, name_distance
FROM likely_pairs
