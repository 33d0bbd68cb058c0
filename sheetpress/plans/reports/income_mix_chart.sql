SELECT sheet_id, col_no, lang, slice_no, share, message AS label,
    CASE WHEN share <> 0 THEN format(CASE WHEN lang = 'eus' THEN '%{:.0f}' ELSE '{:.0f}%' END, share) END AS figure,
    CASE
        WHEN mode = 'autonomas' THEN 100
        WHEN bool_and(share = 0) OVER pie THEN 45
        WHEN count(*) FILTER (share >= 40) OVER pie = 2 THEN 0
        WHEN count(*) FILTER (share >= 40) OVER pie = 1 THEN 90
        ELSE 90 + 3.6 * min(nullif(share, 0)) OVER pie
    END AS start_angle
FROM (
    SELECT sheet_id, col_no, lang, mode, list_position(['ind6', 'ind7', 'ind67agru'], property) AS slice_no,
        coalesce(number, 0) AS share, ['TXT052', 'TXT053', 'TXT054'][slice_no] AS msg_key
    FROM figures
    WHERE slice_no IS NOT NULL
)
LEFT JOIN messages USING (lang, msg_key)
WINDOW pie AS (PARTITION BY sheet_id, col_no, lang)
