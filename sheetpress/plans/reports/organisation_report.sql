WITH shown AS (
    SELECT sheet_id, col_no, lang, property, number, answer,
        CASE
            WHEN property IN ('q1405', 'q1406', 'q1413')
                AND bool_or(property = 'q1405' AND reason_code = 'R1') OVER (PARTITION BY sheet_id, col_no) THEN '*'
            WHEN property IN ('q1203', 'q1201', 'q1405', 'q1406', 'q1413') THEN money
            WHEN property IN ('ind1d', 'ind1h', 'ind1a', 'ind20d', 'ind254') THEN percentage
            WHEN property IN ('ind2', 'ind97', 'ind27') AND number IS NULL THEN '*'
            WHEN property = 'ind2' THEN compact
            WHEN property = 'ind97' THEN format(CASE WHEN lang = 'eus' THEN '%{:.0f}' ELSE '{:.0f}%' END, abs(number))
            WHEN property = 'ind27' THEN answer
            WHEN property = 'ind118' THEN CASE WHEN number <> 0 THEN compact END
            WHEN property IN ('q0107', 'q0101agrupada') THEN CASE WHEN number <> 0 THEN answer END
            WHEN property IN ('ind58', 'ind62', 'ind105', 'ind78', 'ind80') THEN three_state
            WHEN property IN ('Nombre', 'Logo') THEN answer
            ELSE two_state
        END AS text
    FROM figures
),
per_page AS (
    SELECT sheet_id, col_no, lang, map(list(property), list(text)) AS texts,
        map(list(property), list(coalesce(number, 0))) AS numbers
    FROM shown
    GROUP BY sheet_id, col_no, lang
)
SELECT sheet_id, col_no, lang, texts['Nombre'] AS name, texts['Logo'] AS logo,
    texts.ind1d, texts.ind1h, texts.ind1a, texts.ind118, texts.q0107, texts.q0101agrupada, texts.ind2,
    texts.q1203, texts.q1201, texts.ind20d, texts.ind97, texts.ind27, texts.ind58,
    texts.q4104a, texts.q4104b, texts.q4104c, texts.q4104d, texts.ind62, texts.ind105, texts.ind78, texts.ind80,
    texts.ind254, texts.q5305a, texts.q5305b, texts.q5305c, texts.q5305d, texts.ind71,
    numbers.ind6, numbers.ind7, numbers.ind67agru, texts.q1405, texts.q1406, texts.q1413
FROM per_page
SEMI JOIN (FROM valid WHERE mode = 'entidades') USING (sheet_id, col_no)
