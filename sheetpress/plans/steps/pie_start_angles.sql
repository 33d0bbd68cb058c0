SELECT sheet_id, col_no,
    CASE
        WHEN mode = 'autonomas' THEN 100
        WHEN count(number) = 0 THEN 45
        WHEN count(*) FILTER (number >= 40) = 2 THEN 0
        WHEN count(*) FILTER (number >= 40) = 1 THEN 90
        ELSE 90 + 3.6 * min(number)
    END AS start_angle
FROM valid
LEFT JOIN (FROM answers WHERE property IN ('ind6', 'ind7', 'ind67agru') AND number <> 0) USING (sheet_id, col_no)
GROUP BY sheet_id, col_no, mode
