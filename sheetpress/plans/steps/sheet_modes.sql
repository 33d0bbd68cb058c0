SELECT sheet_id, file_name, regexp_extract_all(file_name, ' ([^ ]*)\.csv$', 1)[1] AS mode FROM landed_sheets
