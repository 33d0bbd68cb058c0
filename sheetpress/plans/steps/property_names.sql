SELECT DISTINCT sheet_id, row_no, property AS typed,
    CASE WHEN property NOT IN (FROM missing) THEN replace(property, '/', '_') END AS property
FROM sheet_cells
