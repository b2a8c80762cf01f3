SELECT *, row_number() OVER (PARTITION BY wat_path ORDER BY record_no) AS page_no
FROM wat_page_extract
QUALIFY page_no <= 50
