SELECT root, territory, lang, count(*) FILTER (file_format = 'html') AS html_files,
    count(*) FILTER (file_format = 'png') AS png_files, count(*) FILTER (file_format = 'pdf') AS pdf_files,
    sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified_at
FROM page_files
GROUP BY root, territory, lang
