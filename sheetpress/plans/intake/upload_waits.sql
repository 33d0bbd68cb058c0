WITH waits AS (
    SELECT file_id, uploaded_at, (
        SELECT min({started_at: started_at, run_id: run_id})
        FROM report_runs
        WHERE outcome = 'success' AND started_at >= uploaded_at
    ) AS next_run
    FROM sheets
)
SELECT file_id, next_run.run_id,
    (epoch_us(next_run.started_at) - epoch_us(uploaded_at)) // 1000000 AS wait_seconds,
    (
        SELECT count(*)
        FROM report_runs
        WHERE outcome = 'failed' AND started_at >= uploaded_at AND coalesce(started_at < next_run.started_at, true)
    ) AS failed_runs,
    EXISTS (FROM report_runs WHERE started_at < uploaded_at AND coalesce(ended_at >= uploaded_at, true)) AS mid_run
FROM waits
