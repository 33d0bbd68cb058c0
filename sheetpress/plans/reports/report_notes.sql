WITH notes AS (
    SELECT sheet_id, col_no, lang, property, reason_code AS msg_key
    FROM figures
    WHERE mode = 'entidades' AND noted AND NOT (property = 'ind105' AND EXISTS (
        FROM answers AS labour
        WHERE labour.sheet_id = figures.sheet_id AND labour.col_no = figures.col_no
            AND labour.property = 'ind78' AND labour.reason_code LIKE 'T_'
    ))
    UNION ALL
    SELECT sheet_id, col_no, lang, property, 'G' || list_position(['ind118', 'q0107', 'q0101agrupada'], property)
    FROM figures
    WHERE mode = 'entidades' AND property IN ('ind118', 'q0107', 'q0101agrupada') AND coalesce(number, 0) = 0
)
SELECT sheet_id, col_no, lang, property, msg_key AS note_key, '* ' || coalesce(message, '') AS note
FROM notes
LEFT JOIN messages USING (lang, msg_key)
