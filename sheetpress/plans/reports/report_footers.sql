SELECT sheet_id, col_no, lang, concat_ws(' ', nullif(logo_1, ''), nullif(logo_2, '')) AS logos, web, email,
    replace(upper(coalesce(texts['TXT060'], '')), 'ẞ', 'SS') AS promoter_label,
    replace(upper(coalesce(texts['TXT061'], '')), 'ẞ', 'SS') AS partner_label,
    concat('✔=', texts['TXT076']) AS legend_yes,
    concat('✗=', texts['TXT077']) AS legend_no
FROM report_pages
JOIN contacts USING (sheet_id, col_no)
LEFT JOIN (SELECT lang, map(list(msg_key), list(message)) AS texts FROM messages GROUP BY lang) USING (lang)
