SELECT url, company_name, industry, ingested_at
FROM web_companies
