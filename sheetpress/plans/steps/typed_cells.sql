SELECT sheet_id, col_no, row_no, property, kind, answer, number, flag, reason_code
FROM typed_deliveries
WHERE source = 'archive'
