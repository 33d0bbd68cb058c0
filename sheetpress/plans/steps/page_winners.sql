SELECT page_path, sheet_id, col_no, nif, name
FROM report_pages
QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY arrival DESC) = 1
