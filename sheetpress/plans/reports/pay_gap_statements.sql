SELECT sheet_id, col_no, lang, gap,
    coalesce(CASE WHEN lang = 'eus' THEN '%' || digits ELSE digits || '%' END, '*') AS figure,
    msg_key AS sentence_key, replace(message, 'ind97', digits) AS sentence
FROM (
    SELECT sheet_id, col_no, lang, number AS gap, format('{:.0f}', abs(number)) AS digits,
        CASE WHEN number >= 0 THEN 'TXT025' WHEN number < 0 THEN 'TXT026' END AS msg_key
    FROM figures
    WHERE mode = 'entidades' AND property = 'ind97'
)
LEFT JOIN messages USING (lang, msg_key)
