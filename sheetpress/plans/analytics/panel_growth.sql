SELECT later.survey_year, later.territory, count(*) AS pairs, count(*) FILTER (later.income > earlier.income) AS grew,
    sum(earlier.income) AS income_before, sum(later.income) AS income_after,
    median(later.income / earlier.income) AS median_ratio
FROM standing AS later
JOIN standing AS earlier ON earlier.nif = later.nif AND earlier.survey_year = later.survey_year - 1
WHERE earlier.income > 0 AND later.income > 0
GROUP BY later.survey_year, later.territory
