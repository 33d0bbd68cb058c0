SELECT DISTINCT sheet_id, col_no, lang, key, value FROM layout_pieces WHERE has_source
