SELECT lang, msg_key, message, (SELECT count(*) FROM report_pages WHERE report_pages.lang = messages.lang) AS pages
FROM messages
