-- The staged register rows with their key, their start as a date and their own load time.
SELECT
    abn,
    trim(entity_name, ' ') AS entity_name,
    lower(trim(entity_type, ' ')) AS entity_type,
    entity_status,
    trim(entity_address, ' ') AS entity_address,
    entity_postcode,
    trim(entity_state, ' ') AS entity_state,
    entity_start_date,
    ingested_at,
    raw.entity_type IS NOT NULL
        AND lower(trim(raw.entity_type, ' ')) NOT IN (SELECT lower(trim(type_name, ' ')) FROM entity_types)
        AS needs_verification,
    name_normalized,
    start_day
FROM flagged_register AS raw
WHERE is_kept
QUALIFY 1 = row_number() OVER (
    PARTITION BY abn, name_normalized
    ORDER BY
        ingested_at NULLS FIRST, raw.entity_name, raw.entity_type NULLS FIRST, entity_status,
        raw.entity_address NULLS FIRST, entity_postcode, raw.entity_state NULLS FIRST, entity_start_date
)
