SELECT sheet_id, col_no, generate_subscripts(languages, 1)::INT - 1 AS lang_no, unnest(languages) AS lang
FROM respondents
