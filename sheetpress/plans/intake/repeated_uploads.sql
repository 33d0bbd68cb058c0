SELECT file_id, CASE WHEN same_text_id IS NULL THEN 'new_content' ELSE 'copy' END AS status,
    same_text_id, same_name_id, name_version
FROM (
    SELECT file_id,
        nullif(first_value(file_id) OVER (PARTITION BY file_text ORDER BY uploaded_at, file_id), file_id)
            AS same_text_id,
        lag(file_id) OVER by_name AS same_name_id,
        row_number() OVER by_name AS name_version
    FROM sheets
    WHERE file_text IS NOT NULL
    WINDOW by_name AS (PARTITION BY file_name ORDER BY uploaded_at, file_id)
)
WHERE same_text_id IS NOT NULL OR same_name_id IS NOT NULL
