WITH stored AS (
    FROM page_files WHERE root = ''
), needed AS (
    SELECT page_path, step, format AS file_format, format || page_path[5:-5] || format AS file_path, sheet_id, col_no,
        arrived_at
    FROM (
        SELECT page_path, sheet_id, col_no, arrived_at,
            unnest([1, 2, 3]) AS step, unnest(['html', 'png', 'pdf']) AS format
        FROM (FROM report_pages QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY arrival DESC) = 1)
    )
), own_faults AS (
    SELECT needed.*, CASE
        WHEN modified_at IS NULL THEN 'missing'
        WHEN size_bytes = 0 THEN 'empty'
        WHEN modified_at < lag(modified_at, 1, arrived_at) OVER (PARTITION BY needed.page_path ORDER BY step)
            THEN 'stale'
    END AS fault
    FROM needed LEFT JOIN stored USING (file_path)
)
SELECT file_path, file_format, CASE
    WHEN fault IN ('missing', 'empty') THEN fault
    WHEN min(step) FILTER (fault IS NOT NULL) OVER (PARTITION BY page_path) < step THEN 'upstream'
    ELSE fault
END AS reason, sheet_id, col_no
FROM own_faults
QUALIFY reason IS NOT NULL
UNION ALL
SELECT file_path, file_format, 'orphan', NULL, NULL FROM stored ANTI JOIN needed USING (file_path)
