WITH sizes AS (
    SELECT sheet_id, mode, count(*) AS respondents
    FROM respondents
    WHERE mode IN ('entidades', 'autonomas')
    GROUP BY sheet_id, mode
),
needed AS (
    SELECT sheet_id, unnest(['Nombre', 'NIF', 'Idioma', 'auditoria_balance']) AS property, respondents FROM sizes
    UNION
    SELECT sheet_id, property, respondents FROM sizes JOIN property_registry ON list_contains(shown_in, mode)
)
SELECT sheet_id, property, property IN ('Nombre', 'NIF', 'Idioma', 'auditoria_balance') AS required, respondents
FROM needed
ANTI JOIN answers USING (sheet_id, property)
