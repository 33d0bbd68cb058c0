SELECT sheet_id, col_no, figures.lang, property, reason_code AS note_key, concat('* ', message) AS note
FROM figures
LEFT JOIN messages ON messages.lang = figures.lang AND msg_key = reason_code
WHERE mode = 'entidades' AND noted
