-- Every raw web row with its keys and the flag of each staging rule.
SELECT
    *,
    lower(trim(url, ' ')) AS url_normalized,
    lower(trim(company_name, ' ')) AS name_normalized,
    split_part(split_part(url, '://', 2), '/', 1) AS raw_host,
    lower(raw_host) AS host,
    regexp_matches(url, '(?is)^https?://.*\..+') AS is_valid_url,
    CASE WHEN url IS NOT NULL THEN length(raw_host) <= 253 END AS is_url_length_ok,
    CASE WHEN url IS NOT NULL THEN regexp_full_match(raw_host, '[a-zA-Z0-9.-]*') END AS has_allowed_chars,
    coalesce(name_normalized <> '', false) AS is_valid_company,
    coalesce(regexp_full_match(industry, '[a-zA-Z0-9 -]*'), true) AS is_valid_industry,
    (is_valid_url AND is_url_length_ok AND has_allowed_chars AND is_valid_company AND is_valid_industry)
        IS TRUE AS is_kept
FROM web_companies
