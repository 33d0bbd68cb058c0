SELECT sheet_id, col_no, row_no, property, answer, unrounded AS number
FROM typed_deliveries
WHERE source = 'archive' AND kind IN ('int', 'float')
