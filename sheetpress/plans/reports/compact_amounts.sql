SELECT sheet_id, col_no, lang, property, number AS amount, scale, money AS display
FROM figures
WHERE property IN ('q1203', 'q1201')
