SELECT file_id, row_no, CASE WHEN property NOT IN (FROM missing) THEN property END AS property, filled_cells
FROM records
JOIN (
    SELECT file_id, row_no, count(*) FILTER (col_no >= 4 AND field NOT IN (FROM missing)) AS filled_cells
    FROM fields
    GROUP BY file_id, row_no
) USING (file_id, row_no)
WHERE property IS NULL OR property IN (FROM missing) OR property NOT IN (SELECT property FROM property_registry)
