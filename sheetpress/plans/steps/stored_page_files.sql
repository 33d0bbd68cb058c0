SELECT root, file_format, territory, lang, stem, size_bytes, modified_at FROM page_files
