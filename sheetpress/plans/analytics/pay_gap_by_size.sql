SELECT survey_year,
    CASE
        WHEN workers IS NULL THEN 'unknown'
        WHEN workers < 1 THEN '0'
        WHEN workers < 10 THEN '1-9'
        WHEN workers < 50 THEN '10-49'
        ELSE '50+'
    END AS size_band,
    count(*) AS organisations, count(number) AS with_gap, count(reason_code) AS coded, median(number) AS median_gap,
    sum(number * workers) FILTER (workers > 0) / sum(workers) FILTER (workers > 0 AND number IS NOT NULL)
        AS weighted_gap
FROM standing
LEFT JOIN (FROM answers WHERE property = 'ind97') USING (sheet_id, col_no)
WHERE mode = 'entidades'
GROUP BY survey_year, size_band
