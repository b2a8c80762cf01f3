SELECT
    abn, entity_name, entity_type, entity_status, entity_address, entity_postcode, entity_state,
    entity_start_date, ingested_at
FROM register_entities
