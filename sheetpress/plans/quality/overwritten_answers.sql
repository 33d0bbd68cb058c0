SELECT sheet_id, col_no, property, count(*) AS sheet_rows, arg_min_null(answer, row_no) AS first_cell,
    arg_max_null(answer, row_no) AS answer, max(row_no) AS last_row_no,
    arg_max_null(cells.answer, row_no) IS NULL AS blanked
FROM cells
WHERE source = 'archive' AND property IS NOT NULL
GROUP BY sheet_id, col_no, property
HAVING count(DISTINCT coalesce(cells.answer, '')) > 1
