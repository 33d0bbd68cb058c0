SELECT survey_year, mode, property, count(*) AS asked, count(*) FILTER (answer IS NULL) AS missing,
    count(number) AS numbers, count(flag) AS flags, count(reason_code) AS reason_codes,
    count(*) FILTER (unparsed) AS unparsed, min(number) AS min_number, max(number) AS max_number
FROM valid
JOIN answers USING (sheet_id, col_no)
WHERE kind <> 'text'
GROUP BY survey_year, mode, property
