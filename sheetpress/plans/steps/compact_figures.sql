SELECT sheet_id, col_no, row_no, property, answer, number,
    replace(replace(
        CASE
            WHEN number >= 1e6 THEN format('{:,.1f}M', number / 1000 / 1000)
            WHEN number >= 1e3 THEN format('{:,.1f}K', number / 1000)
            ELSE format('{:,.1f}', number)
        END,
    '.0', ''), '.', ',') AS figure
FROM typed_deliveries
WHERE source = 'archive' AND kind = 'int'
