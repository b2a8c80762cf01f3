SELECT abn, entity_name, url, company_name, tier
FROM (
    SELECT abn, entity_name, url, company_name, 'exact' AS tier, 1 AS strength FROM exact_pairs
    UNION ALL
    SELECT abn, entity_name, url, company_name, 'core', 2 FROM core_name_match
    UNION ALL
    SELECT abn, entity_name, url, company_name, 'likely', 3 FROM likely_pairs
    UNION ALL
    SELECT abn, entity_name, url, company_name, 'host', 4 FROM host_name_match JOIN web_survivors USING (host)
)
QUALIFY strength = min(strength) OVER (PARTITION BY url, company_name)
