SELECT sheet_id, col_no, lang, property, answer,
    CASE WHEN bool_or(property = 'q1405' AND reason_code = 'R1') OVER (PARTITION BY sheet_id, col_no)
        THEN '*' ELSE money END AS shown
FROM figures
WHERE mode = 'entidades' AND property IN ('q1405', 'q1406', 'q1413')
