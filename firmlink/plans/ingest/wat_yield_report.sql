SELECT
    wat_path,
    count(*) AS record_count,
    sum(deliveries - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (NOT is_page) AS other_type,
    count(*) FILTER (is_page AND document IS NULL) AS bad_payload,
    count(document) FILTER (contains(url, '.au') IS NOT TRUE) AS other_domain,
    count(*) FILTER (contains(url, '.au')) AS kept
FROM parsed_records
GROUP BY wat_path
