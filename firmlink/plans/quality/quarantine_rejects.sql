SELECT
    'web' AS raw_table,
    concat_ws(
        ',',
        if(is_valid_url, NULL, 'is_valid_url'),
        if(is_url_length_ok, NULL, 'is_url_length_ok'),
        if(has_allowed_chars, NULL, 'has_allowed_chars'),
        if(is_valid_company, NULL, 'is_valid_company'),
        if(is_valid_industry, NULL, 'is_valid_industry')
    ) AS failed_rules,
    count(*) AS row_count
FROM flagged_web
GROUP BY failed_rules
UNION ALL
SELECT
    'register',
    concat_ws(
        ',',
        if(is_valid_abn, NULL, 'is_valid_abn'),
        if(is_valid_entity_name, NULL, 'is_valid_entity_name'),
        if(is_valid_status, NULL, 'is_valid_status'),
        if(is_valid_postcode, NULL, 'is_valid_postcode'),
        if(is_valid_start_date, NULL, 'is_valid_start_date')
    ) AS failed_rules,
    count(*)
FROM flagged_register
GROUP BY failed_rules
