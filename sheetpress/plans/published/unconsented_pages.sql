SELECT page_path, sheet_id, col_no, nif, name, modified_at
FROM (FROM report_pages QUALIFY arrival = max(arrival) OVER (PARTITION BY page_path))
SEMI JOIN (FROM answers WHERE property = 'Público?' AND lower(answer) = 'no') USING (sheet_id, col_no)
JOIN (SELECT page_path, modified_at FROM page_files WHERE root = '') USING (page_path)
