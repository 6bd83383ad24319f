-- Stored against expected and logged rows per run.
SELECT
    forecast_run_id,
    r.model_name,
    status,
    forecasting_periods,
    rows_inserted,
    count(forecast_id) AS stored_rows,
    count(DISTINCT series) AS series_count,
    forecasting_periods * series_count AS expected_rows,
    coalesce(stored_rows > 0 AND stored_rows = expected_rows, false) AS is_complete,
    coalesce(rows_inserted = stored_rows, false) AS log_matches
FROM forecast_run r LEFT JOIN forecast_output USING (forecast_run_id)
GROUP BY forecast_run_id, r.model_name, status, forecasting_periods, rows_inserted
