SELECT sheet_id, col_no, property, answer,
    CASE
        WHEN kind IN ('int', 'float') AND number IS NOT NULL AND list_contains(groups_of_three, false)
            THEN 'decimal_point'
        WHEN kind = 'combined' AND number IS NOT NULL AND list_contains(groups_of_three, true) THEN 'thousands_dot'
        WHEN kind = 'boolean' AND flag IS NULL
            AND regexp_full_match(lower(answer), '[\s\v\x85\pZ]*(si|sí|no)[\s\v\x85\pZ]*') THEN 'near_flag'
        WHEN reason_code IS NOT NULL AND NOT noted THEN 'stray_code'
        WHEN unparsed THEN 'unparsed'
    END AS issue
FROM (SELECT *, [length(run) = 4 FOR run IN regexp_extract_all(answer, '\.[0-9]*')] AS groups_of_three FROM answers)
SEMI JOIN valid USING (sheet_id, col_no)
WHERE issue IS NOT NULL
