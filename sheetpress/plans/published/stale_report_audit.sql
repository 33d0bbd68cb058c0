SELECT page_path,
    CASE
        WHEN modified_at IS NULL THEN 'missing'
        WHEN landed_at IS NULL THEN 'orphan'
        WHEN size_bytes = 0 THEN 'empty'
        WHEN modified_at < landed_at THEN 'stale'
        ELSE 'fresh'
    END AS status,
    landed_at, modified_at
FROM (SELECT page_path, max(arrived_at) AS landed_at FROM report_pages GROUP BY page_path)
FULL JOIN (FROM page_files WHERE root = '' AND file_format = 'html') USING (page_path)
