SELECT file_id,
    CASE
        WHEN sheets.file_name IS NULL THEN 'ignored'
        WHEN mode IS NULL OR mode NOT IN ('entidades', 'autonomas') THEN 'bad_mode'
        WHEN readable.records IS NULL THEN 'unreadable'
        ELSE 'ready'
    END AS status,
    mode, readable.records::BIGINT AS records, readable.respondents::BIGINT AS respondents,
    strlen(inbox_files.file_text) AS size_bytes
FROM inbox_files
LEFT JOIN sheets USING (file_id)
LEFT JOIN readable USING (file_id)
