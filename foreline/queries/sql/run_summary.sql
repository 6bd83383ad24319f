-- The audit columns of every run.
-- uses: timed_runs
SELECT
    forecast_run_id, model_name, run_timestamp, data_as_of_month, forecasting_periods, status,
    rows_inserted, runtime_seconds, executed_by, error_message
FROM timed_runs
