WITH pages AS (
    SELECT
        wat_path,
        record_no,
        url,
        head ->> 'Title' AS title,
        [
            (tag ->> 'content') FOR tag IN json_extract(head, '$.Metas[*]')
            IF lower(tag ->> 'name') IN ('description', 'industry')
        ][1] AS content
    FROM parsed_records
    WHERE contains(url, '.au')
)
SELECT
    wat_path,
    record_no,
    url,
    regexp_replace(coalesce(title, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS company_name,
    regexp_replace(coalesce(content, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS industry
FROM pages
