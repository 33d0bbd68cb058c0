SELECT lang, msg_key, message FROM messages SEMI JOIN report_pages USING (lang)
