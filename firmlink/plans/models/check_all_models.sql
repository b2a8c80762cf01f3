WITH cells AS (
    SELECT 'stg_web' AS model, column_name, failures
    FROM (SELECT 0 AS auto_id, count(*) - count(COLUMNS(*)) FROM stg_web)
    UNPIVOT (failures FOR column_name IN (auto_id, url, company_name, url_normalized, company_name_normalized))
    UNION ALL
    SELECT 'stg_register', column_name, failures
    FROM (SELECT 0 AS auto_id, count(*) - count(COLUMNS(*)) FROM stg_register)
    UNPIVOT (failures FOR column_name IN (auto_id, abn, entity_name, entity_postcode))
    UNION ALL
    SELECT 'dim_companies', column_name, failures
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM dim_companies)
    UNPIVOT (failures FOR column_name IN (abn, entity_name, url))
    UNION ALL
    SELECT 'fact_company_presence', column_name, failures
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM fact_company_presence)
    UNPIVOT (failures FOR column_name IN (abn, url))
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, column_name, 'not_null' AS test_name, failures FROM cells
    UNION ALL
    SELECT 'stg_register', 'abn', 'unique', count(DISTINCT abn) FROM abn_name_conflicts
    UNION ALL
    SELECT 'stg_register', 'entity_status', 'accepted_values', count(DISTINCT entity_status)
    FROM stg_register
    WHERE entity_status NOT IN ('ACT', 'CAN')
)
