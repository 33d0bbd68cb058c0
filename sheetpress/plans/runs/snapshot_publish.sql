WITH taken AS (
    SELECT file_id AS sheet_id, report_runs.*,
        [trim(entry) FOR entry IN string_split(coalesce(territory_list, ''), ',') IF trim(entry) <> ''] AS places,
        [trim(entry) FOR entry IN string_split(coalesce(language_list, ''), ',') IF trim(entry) <> ''] AS tongues
    FROM sheets
    JOIN report_runs ON outcome = 'success' AND started_at >= uploaded_at
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY started_at, run_id) = 1
)
SELECT run_id,
    strftime(timezone('Europe/Madrid', timezone('UTC', logical_at)), '%Y-%m-%d_%H-%M-%S') AS stamp,
    count(DISTINCT sheet_id) AS sheets,
    count(DISTINCT arrival) AS respondents,
    count(DISTINCT page_path) FILTER (
        (places = [] OR list_contains(places, upper(territory)))
        AND (tongues = [] OR list_contains(tongues, upper(lang)))
    ) AS pages,
    row_number() OVER (ORDER BY started_at DESC, run_id DESC) = 1 AS is_current
FROM taken
LEFT JOIN uploaded_pages USING (sheet_id)
GROUP BY run_id, logical_at, started_at
