SELECT sheet_id, col_no, care.reason_code AS care_code, labour.reason_code AS labour_code,
    care.noted AND coalesce(labour.reason_code NOT LIKE 'T_', true) AS shown
FROM valid
JOIN (FROM answers WHERE property = 'ind105' AND reason_code IS NOT NULL) AS care USING (sheet_id, col_no)
LEFT JOIN (FROM answers WHERE property = 'ind78') AS labour USING (sheet_id, col_no)
WHERE mode = 'entidades'
