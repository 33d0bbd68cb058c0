SELECT sheet_id, col_no, row_no, property, answer, flag
FROM typed_deliveries
WHERE source = 'archive' AND kind = 'boolean'
