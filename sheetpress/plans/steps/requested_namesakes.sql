SELECT sheet_id, col_no, name, nif
FROM valid
SEMI JOIN (SELECT sheet_id, typed_name AS name FROM name_requests) USING (sheet_id, name)
