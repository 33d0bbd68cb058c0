SELECT page_path, territory, lang, mode, sheet_id, col_no, nif, name, income
FROM report_pages
WHERE page_path NOT IN (SELECT file_path FROM output_files)
QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY arrival) = 1
