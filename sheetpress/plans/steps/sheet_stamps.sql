SELECT file_id, run_id, strftime(timezone('Europe/Madrid', timezone('UTC', logical_at)), '%Y-%m-%d_%H-%M-%S') AS stamp
FROM sheets
LEFT JOIN report_runs ON outcome = 'success' AND started_at >= uploaded_at
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY started_at, run_id) = 1
