WITH web AS (
    SELECT
        'web' AS raw_table,
        count(*) AS checked_rows,
        count(*) - count(url) AS url_not_null,
        count(*) - count(company_name) AS company_name_not_null,
        count(url || company_name)
            - count(DISTINCT (url_normalized, name_normalized)) FILTER (url || company_name IS NOT NULL)
            AS unique_key
    FROM flagged_web
),
register AS (
    SELECT
        'register' AS raw_table,
        count(*) AS checked_rows,
        count(*) - count(abn) AS abn_not_null,
        count(*) - count(entity_name) AS entity_name_not_null,
        count(*) - count(entity_start_date) AS entity_start_date_not_null,
        count(*) FILTER (NOT is_valid_status) AS status_check,
        count(*) FILTER (NOT is_valid_postcode) AS postcode_check,
        count(entity_start_date) FILTER (NOT is_valid_start_date) AS start_date_check,
        count(abn || entity_name)
            - count(DISTINCT (abn, name_normalized)) FILTER (abn || entity_name IS NOT NULL) AS unique_key
    FROM flagged_register
)
SELECT raw_table, rule_name, checked_rows, violations, violations = 0 AS passed
FROM (
    SELECT * FROM web UNPIVOT (violations FOR rule_name IN (* EXCLUDE (raw_table, checked_rows)))
    UNION ALL
    SELECT * FROM register UNPIVOT (violations FOR rule_name IN (* EXCLUDE (raw_table, checked_rows)))
)
