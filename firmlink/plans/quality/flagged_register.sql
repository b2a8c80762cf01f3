-- Every raw register row with its key, its start as a date and the flag of each staging rule.
SELECT
    *,
    lower(trim(entity_name, ' ')) AS name_normalized,
    CASE
        WHEN regexp_full_match(entity_start_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND entity_start_date NOT LIKE '0000%'
        THEN try_strptime(replace(entity_start_date, '-', ''), '%Y%m%d')::DATE
    END AS start_day,
    coalesce(regexp_full_match(abn, '[0-9]{11}'), false) AS is_valid_abn,
    coalesce(name_normalized <> '', false) AS is_valid_entity_name,
    entity_status IN ('ACT', 'CAN') AS is_valid_status,
    length(entity_postcode) = 4 AS is_valid_postcode,
    coalesce(start_day <= DATE '2025-06-30', false) AS is_valid_start_date,
    (is_valid_abn AND is_valid_entity_name AND is_valid_status AND is_valid_postcode AND is_valid_start_date)
        IS TRUE AS is_kept
FROM register_entities
