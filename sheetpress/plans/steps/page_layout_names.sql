SELECT sheet_id, col_no, lang, layout_name FROM layout_pages
