SELECT page_path, upper(territory) AS territory, upper(lang) AS lang, strlen(html) AS size_bytes, sha256(html) AS sha256
FROM layout_pages
JOIN report_pages USING (sheet_id, col_no, lang)
WHERE [
    piece NOT IN ('.', '..') AND strlen(piece) <= 255 AND NOT contains(piece, chr(0))
    FOR piece IN string_split(page_path, '/')
] = [true, true, true, true]
QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY arrival DESC) = 1
