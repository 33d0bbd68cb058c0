SELECT sheet_id, col_no, row_no, property, answer, number IS NOT NULL AS is_numeric
FROM typed_deliveries
WHERE source = 'archive' AND kind = 'combined'
