SELECT sheet_id, col_no, lang, message AS heading
FROM report_pages
LEFT JOIN (FROM messages WHERE msg_key = 'TXT003') USING (lang)
