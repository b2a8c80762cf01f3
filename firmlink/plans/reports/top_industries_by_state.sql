SELECT *, (rank() OVER (PARTITION BY entity_state ORDER BY abn_count DESC))::INTEGER AS industry_rank
FROM (
    SELECT coalesce(upper(entity_state), '') AS entity_state, lower(industry) AS industry, count(DISTINCT abn) AS abn_count
    FROM exact_pairs
    WHERE entity_status = 'ACT' AND industry <> ''
    GROUP BY ALL
)
QUALIFY industry_rank <= 10
