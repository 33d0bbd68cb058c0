SELECT sheet_id, col_no, lang, property, answer, two_state AS shown
FROM figures
WHERE regexp_full_match(property, 'q5305[a-d]|ind71')
    OR (mode = 'entidades' AND regexp_full_match(property, 'q4104[a-d]'))
    OR (mode = 'autonomas' AND regexp_full_match(property, 'q3406[a-d]|q4106[acd]|ind62agrupado|q6813[a-d]|q1415[aef]'))
