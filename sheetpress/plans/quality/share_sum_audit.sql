SELECT sheet_id, col_no,
    CASE
        WHEN property IN ('ind6', 'ind7', 'ind67agru') THEN 'income'
        WHEN mode = 'entidades' AND property IN ('ind1d', 'ind1h', 'ind1a') THEN 'gender'
        WHEN mode = 'autonomas' AND property IN ('ind1agrupadod', 'ind1agrupadoh', 'ind1agrupadoa') THEN 'gender'
    END AS share_group,
    count(number)::INT AS numbers, sum(number) AS total,
    CASE
        WHEN min(number) < 0 OR max(number) > 100 THEN 'out_of_range'
        WHEN sum(number) NOT BETWEEN 99 AND 101 THEN 'bad_total'
    END AS issue
FROM standing
JOIN answers USING (sheet_id, col_no)
WHERE share_group IS NOT NULL
GROUP BY sheet_id, col_no, share_group
HAVING issue IS NOT NULL
