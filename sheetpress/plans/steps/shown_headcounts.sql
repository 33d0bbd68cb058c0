SELECT sheet_id, col_no, lang, property, answer,
    CASE WHEN number <> 0 THEN CASE WHEN property = 'ind118' THEN compact ELSE answer END END AS shown
FROM figures
WHERE mode = 'entidades' AND property IN ('ind118', 'q0107', 'q0101agrupada')
