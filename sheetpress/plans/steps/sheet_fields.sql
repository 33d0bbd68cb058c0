SELECT file_id, row_no, col_no, field FROM fields
