SELECT
    a.abn AS abn_a, a.entity_name AS name_a, b.abn AS abn_b, b.entity_name AS name_b,
    name_distance, a.entity_postcode = b.entity_postcode AS same_postcode
FROM similar_names
JOIN register_survivors AS a ON a.name_normalized = register_name
JOIN register_survivors AS b ON b.name_normalized = text
WHERE a.abn < b.abn
