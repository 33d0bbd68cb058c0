WITH needs AS (
    SELECT sheet_id, col_no, label_key AS msg_key
    FROM standing
    JOIN property_registry ON list_contains(shown_in, mode) AND label_key IS NOT NULL
    UNION
    SELECT sheet_id, col_no, title_key FROM standing
    UNION
    SELECT sheet_id, col_no, reason_code
    FROM standing
    JOIN answers USING (sheet_id, col_no)
    WHERE mode = 'entidades' AND noted
)
SELECT lang, msg_key, count(*) AS pages, count(DISTINCT territory) AS territories
FROM needs
JOIN report_pages USING (sheet_id, col_no)
LEFT JOIN messages USING (lang, msg_key)
WHERE coalesce(message, '') = ''
GROUP BY lang, msg_key
