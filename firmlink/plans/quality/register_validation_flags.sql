SELECT
    abn, entity_name, entity_type, entity_status, entity_postcode, entity_start_date,
    is_valid_abn, is_valid_entity_name, is_valid_status, is_valid_postcode, is_valid_start_date,
    CASE WHEN entity_type IS NOT NULL
        THEN lower(trim(entity_type, ' ')) IN (SELECT lower(trim(type_name, ' ')) FROM entity_types)
    END AS is_known_entity_type,
    is_kept
FROM flagged_register
