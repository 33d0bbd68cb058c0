SELECT sheet_id, col_no, lang, layout_name, html FROM layout_pages
