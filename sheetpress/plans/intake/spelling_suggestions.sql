WITH texts AS (
    SELECT sheet_id AS file_id, 'territory' AS sort, territory AS typed FROM uploaded
    UNION ALL
    SELECT file_id, 'property', property FROM records WHERE property NOT IN (FROM missing)
),
known AS (
    SELECT 'territory' AS sort, code AS typed FROM territories
    UNION
    SELECT 'property', property FROM property_registry
)
SELECT file_id, sort, unknown.typed, known.typed AS suggestion, count(*) AS occurrences
FROM (FROM texts ANTI JOIN known USING (sort, typed)) AS unknown
JOIN known USING (sort)
WHERE lower(regexp_replace(unknown.typed, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) = lower(known.typed)
GROUP BY ALL
