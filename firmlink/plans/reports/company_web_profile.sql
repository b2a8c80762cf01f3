WITH hosts AS (SELECT abn, host, count(DISTINCT url_normalized) AS addresses FROM exact_pairs GROUP BY ALL),
industries AS (SELECT abn, lower(industry) AS name, count(*) AS uses FROM exact_pairs WHERE industry <> '' GROUP BY ALL)
SELECT
    abn,
    sum(addresses)::BIGINT AS page_count,
    count(*) AS host_count,
    first(host ORDER BY addresses DESC, host) AS main_host,
    (SELECT first(name ORDER BY uses DESC, name) FROM industries WHERE industries.abn = hosts.abn) AS main_industry
FROM hosts
GROUP BY abn
