WITH seen AS (SELECT survey_year, territory, list(survey_year) OVER (PARTITION BY nif) AS years FROM standing),
movements AS (
    SELECT survey_year, territory,
        CASE
            WHEN list_contains(years, survey_year - 1) THEN 'continuing'
            WHEN list_min(years) < survey_year THEN 'returned'
            ELSE 'new'
        END AS movement
    FROM seen
    UNION ALL
    SELECT survey_year + 1, territory, 'lapsed'
    FROM seen
    WHERE NOT list_contains(years, survey_year + 1) AND survey_year < (SELECT max(survey_year) FROM standing)
)
SELECT survey_year, territory, count(*) FILTER (movement = 'new') AS newcomers,
    count(*) FILTER (movement = 'continuing') AS continuing, count(*) FILTER (movement = 'returned') AS returned,
    count(*) FILTER (movement = 'lapsed') AS lapsed
FROM movements
GROUP BY survey_year, territory
