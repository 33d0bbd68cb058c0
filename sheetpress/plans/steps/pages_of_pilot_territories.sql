SELECT sheet_id, col_no, lang, territory, nif, page_path
FROM report_pages
WHERE upper(territory) IN ('BRU', 'LQU', 'ALT', 'TE')
