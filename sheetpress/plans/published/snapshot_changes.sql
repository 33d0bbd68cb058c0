WITH snapshots AS (
    SELECT root, row_number() OVER (ORDER BY stamp, root) AS place FROM page_files WHERE root <> '' GROUP BY stamp, root
),
held AS (SELECT place, page_path, size_bytes FROM page_files JOIN snapshots USING (root) WHERE file_format = 'html')
SELECT root, page_path,
    CASE WHEN size_before IS NULL THEN 'added' WHEN size_after IS NULL THEN 'dropped' ELSE 'resized' END AS status,
    size_before, size_after
FROM (SELECT place + 1 AS place, page_path, size_bytes AS size_before FROM held)
FULL JOIN (SELECT place, page_path, size_bytes AS size_after FROM held) USING (place, page_path)
JOIN snapshots USING (place)
WHERE size_before IS DISTINCT FROM size_after
