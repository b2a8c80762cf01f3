-- The numbered, non-empty pieces of each staged page's title.
SELECT *
FROM (
    SELECT url, company_name, generate_subscripts(pieces, 1) AS segment_no, lower(trim(unnest(pieces), ' ')) AS piece
    FROM (SELECT *, regexp_split_to_array(company_name, '\||: | - | – ') AS pieces FROM web_survivors)
)
WHERE piece <> ''
