SELECT *, ingested_at::DATE AS load_date, count(*) AS copies
FROM web_companies
GROUP BY ALL
