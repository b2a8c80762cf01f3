SELECT
    ingested_at::DATE AS load_date,
    count(*) AS row_count,
    count(*) FILTER ((is_valid_url AND is_url_length_ok AND has_allowed_chars) IS NOT TRUE) AS bad_url,
    count(*) FILTER (NOT is_valid_company) AS bad_name,
    count(*) FILTER (NOT is_valid_industry) AS bad_industry,
    count(*) FILTER (NOT is_kept) AS rejected,
    rejected / row_count AS reject_share
FROM flagged_web
GROUP BY load_date
