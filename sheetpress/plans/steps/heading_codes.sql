SELECT DISTINCT sheet_id, col_no, heading, territory
FROM sheet_cells
JOIN (FROM cells WHERE source = 'archive') USING (sheet_id, col_no, row_no)
