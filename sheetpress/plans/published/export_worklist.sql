SELECT *, png_path NOT IN (SELECT file_path FROM output_files) AS needs_png,
    pdf_path NOT IN (SELECT file_path FROM output_files) AS needs_pdf
FROM (
    SELECT file_path, territory, lang, stem,
        concat_ws('/', 'png', territory, lang, stem || '.png') AS png_path,
        concat_ws('/', 'pdf', territory, lang, stem || '.pdf') AS pdf_path
    FROM page_files
    WHERE root = '' AND file_format = 'html'
)
WHERE needs_png OR needs_pdf
