SELECT *
FROM wat_page_extract
ORDER BY wat_path, record_no
LIMIT 50000
