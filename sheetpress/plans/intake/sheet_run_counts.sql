SELECT sheet_id, coalesce(COLUMNS('respondents|with_territory|_pages'), 0)
FROM landed_sheets
LEFT JOIN (
    SELECT sheet_id, count(*) AS respondents, count(*) FILTER (known_territory) AS with_territory,
        count(*) FILTER (rejection IS NULL) AS valid_respondents
    FROM respondents
    GROUP BY sheet_id
) USING (sheet_id)
LEFT JOIN (
    SELECT sheet_id, count(*) AS wanted_pages,
        count(*) FILTER (lang NOT IN ('cas', 'en', 'cat', 'eus', 'gal', 'ast')) AS unlabelled_pages,
        count(DISTINCT page_path) AS written_pages
    FROM report_pages
    GROUP BY sheet_id
) USING (sheet_id)
