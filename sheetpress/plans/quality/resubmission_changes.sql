WITH versions AS (
    SELECT sheet_id, col_no, survey_year, nif,
        row_number() OVER (PARTITION BY survey_year, nif ORDER BY arrival) AS version
    FROM valid
),
given AS (SELECT survey_year, nif, version, property, answer FROM versions JOIN answers USING (sheet_id, col_no))
SELECT sheet_id, col_no, property, survey_year, nif, version, old_answer, new_answer
FROM (SELECT survey_year, nif, version + 1 AS version, property, answer AS old_answer FROM given)
FULL JOIN (SELECT survey_year, nif, version, property, answer AS new_answer FROM given)
    USING (survey_year, nif, version, property)
JOIN versions USING (survey_year, nif, version)
WHERE version > 1 AND old_answer IS DISTINCT FROM new_answer
