SELECT sheet_id, col_no, property, number, count(*) OVER alike AS peers, median(number) OVER alike AS peer_median,
    100 * (rank() OVER ranked - 1 + count(*) OVER ranked) / 2 / count(*) OVER alike AS percentile
FROM standing
JOIN answers USING (sheet_id, col_no)
WHERE number IS NOT NULL AND property IN ('q1203', 'ind118', 'ind20d', 'ind97', 'ind27', 'ind254', 'ind254A')
WINDOW alike AS (PARTITION BY survey_year, territory, mode, property),
    ranked AS (PARTITION BY survey_year, territory, mode, property ORDER BY number)
