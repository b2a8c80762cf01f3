WITH decided AS (
    SELECT concat_ws('|', abn, lower(trim(entity_name, ' ')), lower(trim(url, ' ')), lower(trim(company_name, ' ')))
    FROM match_reviews
    WHERE is_match IS NOT NULL
)
SELECT
    abn, entity_name, url, company_name, name_distance,
    count(*) OVER (PARTITION BY name_distance) AS stratum_size,
    stratum_size / least(stratum_size, 100) AS sample_weight
FROM (SELECT *, concat_ws('|', abn, register_name, url_normalized, web_name) AS text FROM likely_pairs)
WHERE text NOT IN (SELECT * FROM decided)
QUALIFY row_number() OVER (PARTITION BY name_distance ORDER BY sha256(text), entity_name, url) <= 100
