SELECT file_format, territory, lang, stem, file_path, stamp, size_bytes,
    count(*) OVER (PARTITION BY page_path) AS copies, starts_with(root, 'historico/') AS in_history
FROM page_files
WHERE root <> ''
QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY stamp DESC, root DESC) = 1
