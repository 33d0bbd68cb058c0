SELECT sheet_id, col_no, page.lang, title_key,
    regexp_extract(message, '^[^ ]*( [^ ]*)?') AS title_lead,
    substr(message, length(title_lead) + 2) AS title_rest,
    CASE WHEN message IS NOT NULL THEN survey_year END AS title_year
FROM report_pages AS page
LEFT JOIN messages ON messages.lang = page.lang AND msg_key = title_key
