SELECT sheet_id, col_no, lang, property, answer, three_state AS shown
FROM figures
WHERE mode = 'entidades' AND property IN ('ind58', 'ind62', 'ind105', 'ind78', 'ind80')
