WITH per_page AS (
    SELECT sheet_id, col_no, lang,
        map(list(property), list(
            CASE
                WHEN property IN ('ind118', 'ind1agrupado') THEN coalesce(compact, '*')
                WHEN property IN ('q1203', 'q1201') THEN money
                WHEN property IN ('ind1agrupadod', 'ind1agrupadoh', 'ind1agrupadoa', 'ind254A') THEN percentage
                WHEN property IN ('Nombre', 'Logo') THEN answer
                ELSE two_state
            END
        )) AS texts,
        map(list(property), list(coalesce(number, 0))) AS numbers
    FROM figures
    WHERE mode = 'autonomas'
    GROUP BY sheet_id, col_no, lang
)
SELECT sheet_id, col_no, lang, texts['Nombre'] AS name, texts['Logo'] AS logo,
    texts.ind1agrupadod, texts.ind1agrupadoh, texts.ind1agrupadoa, texts.ind118, texts.ind1agrupado,
    texts.q1203, texts.q1201, texts.q3406a, texts.q3406b, texts.q3406c, texts.q3406d,
    texts.q4106a, texts.q4106c, texts.q4106d, texts.ind62agrupado,
    texts.q6813a, texts.q6813b, texts.q6813c, texts.q6813d,
    texts['ind254A'] AS ind254a, texts.q5305a, texts.q5305b, texts.q5305c, texts.q5305d, texts.ind71,
    numbers.ind6, numbers.ind7, numbers.ind67agru, texts.q1415a, texts.q1415e, texts.q1415f
FROM per_page
