SELECT sheet_id, col_no, lang, property, answer, CASE WHEN number IS NULL THEN '*' ELSE answer END AS shown
FROM figures
WHERE mode = 'entidades' AND property = 'ind27'
