SELECT sheet_id, col_no, territory,
    concat('{', string_agg(to_json(property) || ':' || coalesce(to_json(answer), 'null'), ',' ORDER BY property), '}')
        AS record
FROM respondents
LEFT JOIN answers USING (sheet_id, col_no)
GROUP BY sheet_id, col_no, territory
