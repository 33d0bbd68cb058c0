WITH choices AS (
    SELECT stem, source, sheet_id, col_no, arrived_at,
        lower(regexp_replace(answer, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS said,
        row_number() OVER (ORDER BY arrived_at, source = 'inbox', sheet_id, col_no) AS turn
    FROM all_respondents JOIN all_answers USING (source, sheet_id, col_no)
    WHERE rejection IS NULL AND property = 'Público?'
), blocked AS (
    FROM choices AS refusal
    WHERE said = 'no' AND NOT EXISTS (
        FROM choices AS later
        WHERE later.stem = refusal.stem AND later.turn > refusal.turn AND later.said IN ('si', 'sí')
    )
    QUALIFY turn = min(turn) OVER (PARTITION BY stem)
)
SELECT file_path, root, source, sheet_id AS source_id, col_no, arrived_at AS refused_at,
    modified_at >= arrived_at AS written_after
FROM page_files JOIN blocked USING (stem)
