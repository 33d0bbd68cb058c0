SELECT file_id AS sheet_id, file_name, 2025 AS survey_year, uploaded_at AS landed_at,
    readable.records::BIGINT * readable.respondents AS cells
FROM sheets
JOIN readable USING (file_id)
