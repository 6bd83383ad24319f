-- Predictions without a completed run.
SELECT
    forecast_run_id,
    o.model_name,
    if(status IS NULL, 'no_log', 'not_completed') AS reason,
    status,
    count(*) AS stored_rows,
    count(DISTINCT series) AS series_count,
    min(forecast_date) AS first_date,
    max(forecast_date) AS last_date
FROM forecast_output o LEFT JOIN forecast_run USING (forecast_run_id)
WHERE status IS DISTINCT FROM 'completed'
GROUP BY ALL
