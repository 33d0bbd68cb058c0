SELECT sheet_id, col_no, row_no, property, answer, number, (number >= 1e3)::INT + (number >= 1e6)::INT AS scale,
    [number, number / 1000, number / 1000 / 1000][scale + 1] AS scaled
FROM typed_deliveries
WHERE source = 'archive' AND kind = 'int'
