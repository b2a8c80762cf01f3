SELECT
    url, company_name, industry,
    is_valid_url, is_url_length_ok, has_allowed_chars, is_valid_company, is_valid_industry, is_kept
FROM flagged_web
