WITH verdicts AS (
    SELECT r.abn, r.entity_name, w.url, w.company_name, review_id, is_match
    FROM match_reviews AS m
    JOIN register_survivors AS r ON r.abn = m.abn AND r.name_normalized = lower(trim(m.entity_name, ' '))
    JOIN web_survivors AS w
        ON w.url_normalized = lower(trim(m.url, ' ')) AND w.name_normalized = lower(trim(m.company_name, ' '))
    WHERE is_match IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY r.abn, r.entity_name, w.url, w.company_name ORDER BY reviewed_at DESC, review_id DESC
    )
)
SELECT
    abn, entity_name, url, company_name, name_distance, review_id,
    CASE
        WHEN is_match THEN 'confirmed' WHEN NOT is_match THEN 'rejected'
        WHEN name_distance = 0 THEN 'exact' ELSE 'pending'
    END AS decision
FROM likely_pairs FULL JOIN verdicts USING (abn, entity_name, url, company_name)
