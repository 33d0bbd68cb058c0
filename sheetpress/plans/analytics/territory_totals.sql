SELECT CASE grouping(territory, mode) WHEN 0 THEN 'mode' WHEN 1 THEN 'territory' ELSE 'year' END AS level,
    survey_year, coalesce(territory, '') AS territory, coalesce(mode, '') AS mode,
    count(*) AS respondents, count(income) AS with_income,
    sum(workers) AS workers, sum(income) AS income, sum(number) AS expenses
FROM standing
LEFT JOIN (FROM answers WHERE property = 'q1201') USING (sheet_id, col_no)
GROUP BY survey_year, ROLLUP (standing.territory, standing.mode)
