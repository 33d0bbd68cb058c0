-- The terms that the other statements share. `source` tells the inbox from the archive.
WITH
missing(text) AS (
    VALUES (''), ('NA'), ('N/A'), ('n/a'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('<NA>'), ('NULL'), ('null'), ('None'),
        ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')
),
-- Inbox sheets, cut into fields that each end in a comma or a line break.
sheets AS (
    SELECT *, regexp_extract_all(file_name, ' ([^ ]*)\.csv$', 1)[1] AS mode
    FROM inbox_files
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
),
tokens AS (
    SELECT file_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS token_no
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(file_text, '^\x{FEFF}', '') || chr(13) || chr(10),
            '(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*(?:,|\n|$)'
        ) AS pieces
        FROM sheets
    )
),
line_tokens AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY token_no) - 1 AS col_no
    FROM (
        SELECT *, count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no, regexp_replace(token, '(,|\r?\n)$', '') AS body
        FROM tokens
        WHERE token <> ''
    )
),
all_fields AS (
    SELECT file_id, (dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS row_no,
        col_no::INT AS col_no,
        replace(regexp_extract(body, '^"((?:[^"]|"")*)"', 1), '""', '"')
            || regexp_replace(body, '^"(?:[^"]|"")*"', '') AS field,
        regexp_full_match(token, '"(?:[^"]|"")*') AS unclosed
    FROM line_tokens
    WHERE col_no > 0 OR body <> '' OR token = ','
),
readable AS (
    SELECT file_id, max(row_no) AS records, max(col_no) - 3 AS respondents
    FROM all_fields
    GROUP BY file_id
    HAVING NOT bool_or(unclosed) AND max(col_no) >= 4 AND max(col_no) = max(col_no) FILTER (row_no = 0)
),
fields AS (SELECT file_id, row_no, col_no, field FROM all_fields SEMI JOIN readable USING (file_id)),
records AS (SELECT file_id, row_no, max(field) FILTER (col_no = 1) AS property FROM fields GROUP BY ALL),
inbox_cells AS (
    SELECT header.file_id, header.col_no, records.row_no, header.field AS heading, property, fields.field AS cell
    FROM fields AS header
    JOIN records USING (file_id)
    LEFT JOIN fields ON fields.file_id = header.file_id AND fields.row_no = records.row_no
        AND fields.col_no = header.col_no
    WHERE header.row_no = 0 AND header.col_no >= 4
),
-- What cells mean.
deliveries AS (
    SELECT source, sheet_id, col_no, row_no, cell, loaded_at,
        CASE WHEN split_part(heading, '.', 1) NOT IN (FROM missing) THEN split_part(heading, '.', 1) END AS territory,
        CASE WHEN property NOT IN (FROM missing) THEN replace(property, '/', '_') END AS property,
        CASE WHEN cell NOT IN (FROM missing) THEN cell END AS answer
    FROM (
        SELECT 'archive' AS source, sheet_id, col_no, row_no, heading, property, cell, loaded_at FROM sheet_cells
        UNION ALL
        SELECT 'inbox', file_id, col_no, row_no, heading, CASE WHEN row_no > 0 THEN property END, cell, NULL
        FROM inbox_cells
    )
),
typed_deliveries AS (
    SELECT * EXCLUDE (bare, digits, value),
        CASE WHEN isfinite(value) THEN value + 0.0 END AS unrounded,
        CASE WHEN kind = 'int' THEN round_even(unrounded, 0) + 0.0 ELSE unrounded END AS number,
        CASE WHEN kind = 'boolean' AND lower(answer) IN ('si', 'no') THEN lower(answer) = 'si' END AS flag,
        CASE WHEN kind <> 'text' AND regexp_full_match(bare, 'E[1-9]|S1|T[1-4]|R1') THEN bare END AS reason_code,
        kind <> 'text' AND answer IS NOT NULL AND number IS NULL AND flag IS NULL AND reason_code IS NULL AS unparsed
    FROM (
        SELECT deliveries.*, coalesce(known.kind, 'text') AS kind, coalesce(note_codes, []) AS note_codes,
            CASE WHEN known.kind IN ('int', 'float') THEN translate(answer, ' €.', '') ELSE answer END AS bare,
            regexp_replace(replace(bare, ',', '.'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS digits,
            CASE WHEN known.kind <> 'boolean'
                AND regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(digits AS DOUBLE) END AS value
        FROM deliveries
        LEFT JOIN (FROM property_registry WHERE kind IN ('int', 'float', 'combined', 'boolean')) AS known
            USING (property)
    )
),
cells AS (SELECT DISTINCT * FROM typed_deliveries),
all_answers AS (
    FROM cells
    WHERE property IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY source, sheet_id, col_no, property)
),
answers AS (
    SELECT sheet_id, col_no, property, kind, answer, number, flag, reason_code, unparsed,
        coalesce(list_contains(note_codes, reason_code), false) AS noted
    FROM all_answers
    WHERE source = 'archive'
),
-- Lookups.
attributes AS (
    SELECT code AS territory,
        CASE WHEN logo_1 NOT IN (FROM missing) THEN logo_1 ELSE '' END AS logo_1,
        CASE WHEN logo_2 NOT IN (FROM missing) THEN logo_2 ELSE '' END AS logo_2,
        CASE WHEN web NOT IN (FROM missing) THEN web ELSE '' END AS web,
        CASE WHEN email NOT IN (FROM missing) THEN email ELSE '' END AS email
    FROM territories
    WHERE code IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY code)
),
messages AS (
    SELECT lang, msg_key,
        CASE WHEN cell NOT IN (FROM missing) THEN regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') END
            AS message
    FROM (
        SELECT msg_key, unnest(['cas', 'en', 'cat', 'eus', 'gal', 'ast']) AS lang,
            unnest([castellano, english, catala, euskera, galego, asturianu]) AS cell
        FROM (FROM message_catalog QUALIFY line_no = max(line_no) OVER (PARTITION BY msg_key))
        WHERE msg_key NOT IN (FROM missing)
    )
),
-- Respondents and their pages.
assembled AS (
    SELECT source, sheet_id, col_no, arg_min_null(territory, row_no) AS territory,
        arg_max_null(answer, row_no) FILTER (property = 'NIF') AS nif,
        arg_max_null(answer, row_no) FILTER (property = 'Nombre') AS name,
        arg_max_null(answer, row_no) FILTER (property = 'Idioma') AS languages_typed,
        CASE WHEN lower(arg_max_null(answer, row_no) FILTER (property = 'auditoria_balance')) = 'bal'
            THEN 'TXT001' ELSE 'TXT002' END AS title_key,
        arg_max_null(number, row_no) FILTER (property = 'q1203') AS income,
        arg_max_null(number, row_no) FILTER (property = 'ind118') AS workers
    FROM cells
    GROUP BY source, sheet_id, col_no
),
all_respondents AS (
    SELECT *,
        rtrim(ltrim(regexp_replace(nif, '[\x00-\x1f\x7f\\/:*?"<>|]', '', 'g'), ' '), ' .') AS stem,
        list_filter(pieces, lambda piece, place: piece <> '' AND list_position(pieces, piece) = place) AS languages,
        CASE
            WHEN mode IS NULL OR mode NOT IN ('entidades', 'autonomas') THEN 'bad_mode'
            WHEN NOT known_territory THEN 'unknown_territory'
            WHEN coalesce(stem, '') = '' THEN 'no_nif'
            WHEN coalesce(len(languages), 0) = 0 THEN 'no_language'
        END AS rejection,
        row_number() OVER (ORDER BY arrived_at, sheet_id, col_no) AS arrival
    FROM (
        SELECT *, coalesce(territory IN (SELECT territory FROM attributes), false) AS known_territory,
            list_transform(
                string_split(languages_typed, ';'),
                lambda piece: lower(regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            ) AS pieces
        FROM assembled
    )
    LEFT JOIN (
        SELECT 'archive' AS source, sheet_id, regexp_extract_all(file_name, ' ([^ ]*)\.csv$', 1)[1] AS mode,
            survey_year, landed_at AS arrived_at
        FROM landed_sheets
        UNION ALL
        SELECT 'inbox', file_id, mode, NULL, uploaded_at FROM sheets
    ) USING (source, sheet_id)
),
all_pages AS (
    SELECT *, 'html/' || upper(territory) || '/' || upper(lang) || '/' || stem || '.html' AS page_path
    FROM (SELECT *, unnest(languages) AS lang FROM all_respondents WHERE rejection IS NULL)
),
respondents AS (FROM all_respondents WHERE source = 'archive'),
uploaded AS (FROM all_respondents WHERE source = 'inbox'),
valid AS (FROM respondents WHERE rejection IS NULL),
standing AS (FROM valid QUALIFY arrival = max(arrival) OVER (PARTITION BY survey_year, nif)),
report_pages AS (FROM all_pages WHERE source = 'archive'),
uploaded_pages AS (FROM all_pages WHERE source = 'inbox'),
contacts AS (
    SELECT sheet_id, col_no, territory,
        coalesce(max(coalesce(answer, '')) FILTER (property = 'logo_1'), any_value(logo_1)) AS logo_1,
        coalesce(max(coalesce(answer, '')) FILTER (property = 'logo_2'), any_value(logo_2)) AS logo_2,
        coalesce(max(coalesce(answer, '')) FILTER (property = 'web'), any_value(web)) AS web,
        coalesce(max(coalesce(answer, '')) FILTER (property = 'email'), any_value(email)) AS email
    FROM respondents
    JOIN attributes USING (territory)
    LEFT JOIN answers USING (sheet_id, col_no)
    GROUP BY sheet_id, col_no, territory
),
-- Every way in which a page can show each registered indicator.
figures AS (
    SELECT *,
        CASE WHEN number / 1000 >= 1000 THEN 2 WHEN number >= 1000 THEN 1 WHEN number IS NOT NULL THEN 0 END AS scale,
        replace(
            regexp_replace(format('{:,.1f}', [number, number / 1000, number / 1000 / 1000][scale + 1]), '\.0$', ''),
            '.', ','
        ) || ['', coalesce(thousand_word, ''), 'M'][scale + 1] AS compact,
        coalesce(compact || '€', '*') AS money,
        coalesce(CASE WHEN lang = 'eus' THEN '%' || compact ELSE compact || '%' END, '*') AS percentage,
        CASE WHEN flag THEN '✔' ELSE '✗' END AS two_state,
        CASE WHEN flag THEN '✔' WHEN NOT flag THEN '✗' ELSE '' END AS three_state
    FROM (
        SELECT sheet_id, col_no, lang, mode, unnest((SELECT list(property) FROM property_registry)) AS property
        FROM report_pages
    )
    LEFT JOIN answers USING (sheet_id, col_no, property)
    LEFT JOIN (SELECT lang, message AS thousand_word FROM messages WHERE msg_key = 'TXT059') USING (lang)
),
-- Supplied layouts, cut at their placeholders and put together again.
layout_pieces AS (
    SELECT page.*,
        key IN ('YEAR', 'logo_1', 'logo_2', 'web', 'email') OR msg_key IS NOT NULL OR property IS NOT NULL
            AS has_source,
        CASE
            WHEN key = 'YEAR' THEN survey_year::VARCHAR
            WHEN msg_key IS NOT NULL THEN message
            WHEN property IS NOT NULL THEN answer
            ELSE MAP {'logo_1': logo_1, 'logo_2': logo_2, 'web': web, 'email': email}[key]
        END AS value
    FROM (
        SELECT sheet_id, col_no, lang, territory, survey_year, layout_name, unnest(texts) AS text,
            generate_subscripts(texts, 1) AS piece_no, unnest(regexp_extract_all(markup, '\{\{([^{}]*)\}\}', 1)) AS key
        FROM (
            SELECT *, regexp_split_to_array(markup, '\{\{[^{}]*\}\}') AS texts
            FROM report_pages
            JOIN page_layouts ON layout_name IN (mode, mode || '_' || upper(lang))
            QUALIFY layout_name = max(layout_name) OVER (PARTITION BY sheet_id, col_no, lang)
        )
    ) AS page
    JOIN attributes USING (territory)
    LEFT JOIN messages ON messages.lang = page.lang AND msg_key = key
    LEFT JOIN answers ON answers.sheet_id = page.sheet_id AND answers.col_no = page.col_no AND property = key
),
layout_pages AS (
    SELECT sheet_id, col_no, lang, layout_name, string_agg(
        concat(text, value.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
            .replace('"', '&quot;').replace(chr(39), '&#39;')),
        '' ORDER BY piece_no
    ) AS html
    FROM layout_pieces
    GROUP BY sheet_id, col_no, lang, layout_name
),
-- The report store.
page_files AS (
    SELECT file_path, size_bytes, modified_at, piece.root, right(piece.root, 19) AS stamp, piece.page_path,
        piece.file_format, piece.territory, piece.lang, piece.stem
    FROM (
        SELECT *, regexp_extract(
            file_path,
            '^(?:((?:historico/)?\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)/)?((html|png|pdf)/([^/]+)/([^/]+)/([^/]+)\.(\w+))$',
            ['root', 'page_path', 'file_format', 'territory', 'lang', 'stem', 'extension']
        ) AS piece
        FROM output_files
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, size_bytes DESC) = 1
    )
    WHERE piece.file_format <> '' AND piece.extension = piece.file_format AND piece.territory <> 'static'
)
