-- Each run's latest report, and whether it hangs.
WITH winners AS (
    SELECT DISTINCT ON (forecast_run_id) forecast_run_id, model_name, status
    FROM run_status_feed
    ORDER BY
        run_timestamp DESC, status = 'pending', status = 'running', status DESC, model_name DESC
),
spans AS (
    SELECT
        forecast_run_id,
        min(run_timestamp) AS first_report_at,
        max(run_timestamp) AS last_report_at,
        count(DISTINCT (run_timestamp, status)) AS reports
    FROM run_status_feed GROUP BY ALL
)
SELECT
    *,
    status IN ('pending', 'running')
        AND last_report_at < max(last_report_at) OVER () - INTERVAL 1 HOUR AS is_stuck
FROM winners JOIN spans USING (forecast_run_id)
