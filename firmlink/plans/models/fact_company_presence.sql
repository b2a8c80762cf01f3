SELECT abn, url, entity_name, industry, abr_ingested_at, web_ingested_at
FROM dim_companies
