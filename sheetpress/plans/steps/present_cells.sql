SELECT sheet_id, col_no, row_no, cell, answer FROM deliveries WHERE source = 'archive'
