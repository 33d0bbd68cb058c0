SELECT file_id, col_no, row_no, coalesce(property, '') AS property, cell FROM inbox_cells
