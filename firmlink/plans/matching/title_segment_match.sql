SELECT
    abn, entity_name, url, company_name,
    first(segment_no ORDER BY name_distance, segment_no)::INTEGER AS segment_no,
    min(name_distance) AS name_distance
FROM title_pieces
JOIN similar_names ON text = piece
JOIN register_survivors ON name_normalized = register_name
GROUP BY abn, entity_name, url, company_name
