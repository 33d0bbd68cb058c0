SELECT nif, page_path, sheet_id, col_no, name
FROM (FROM report_pages QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY arrival DESC) = 1)
SEMI JOIN uploaded_pages USING (nif)
