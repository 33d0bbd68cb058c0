SELECT sheet_id, col_no, row_no, property, answer, number
FROM typed_deliveries
WHERE source = 'archive' AND kind = 'combined'
