SELECT *, yes_count / nullif(yes_count + no_count, 0) AS yes_share,
    sum(yes_count) OVER everywhere / nullif(sum(yes_count + no_count) OVER everywhere, 0) AS overall_share
FROM (
    SELECT survey_year, territory, mode, property, count(*) FILTER (flag) AS yes_count,
        count(*) FILTER (NOT flag) AS no_count, count(*) FILTER (flag IS NULL) AS other_count
    FROM standing
    JOIN property_registry ON kind = 'boolean' AND list_contains(shown_in, mode)
    LEFT JOIN answers USING (sheet_id, col_no, property)
    GROUP BY survey_year, territory, mode, property
)
WINDOW everywhere AS (PARTITION BY survey_year, mode, property)
