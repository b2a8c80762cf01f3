SELECT DISTINCT abn, entity_name, lower(trim(url, ' ')) AS url_normalized, entity_status
FROM wat_page_extract
JOIN register_survivors ON name_normalized = lower(company_name)
WHERE regexp_matches(url, '(?is)^https?://.*\..+')
    AND regexp_full_match(split_part(split_part(url, '://', 2), '/', 1), '[a-zA-Z0-9.-]{0,253}')
    AND regexp_full_match(industry, '[a-zA-Z0-9 -]*')
