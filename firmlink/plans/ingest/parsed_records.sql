-- Each distinct archive record with its deliveries and, for a sound page, its address and head.
SELECT
    wat_path,
    record_no,
    deliveries,
    warc_type IS NOT DISTINCT FROM 'metadata' AS is_page,
    CASE WHEN is_page AND json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document,
    document ->> '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"' AS url,
    document -> '$.Envelope."Payload-Metadata"."HTTP-Response-Metadata"."HTML-Metadata".Head' AS head
FROM (SELECT *, count(*) AS deliveries FROM wat_records GROUP BY ALL)
