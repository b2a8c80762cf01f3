WITH businesses AS (
    SELECT
        abn,
        coalesce(upper(entity_state), '') AS entity_state,
        coalesce(entity_type, '') AS entity_type,
        name_normalized IN (SELECT name_normalized FROM exact_pairs) AS is_exact,
        name_normalized IN (SELECT register_name FROM likely_pairs) AS is_likely
    FROM register_survivors
)
SELECT
    ['state_type', 'state', 'type', 'total'][grouping(entity_state, entity_type) + 1] AS grouped_by,
    entity_state,
    entity_type,
    count(DISTINCT abn) AS abn_count,
    count(DISTINCT abn) FILTER (is_exact) AS exact_abns,
    count(DISTINCT abn) FILTER (is_likely) AS likely_abns,
    exact_abns / abn_count AS exact_share,
    likely_abns / abn_count AS likely_share
FROM businesses
GROUP BY CUBE (entity_state, entity_type)
HAVING abn_count > 0
