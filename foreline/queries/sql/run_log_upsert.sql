-- The winning row of each run among the log and the status reports.
SELECT * EXCLUDE (logged)
FROM (
    SELECT *, true AS logged FROM forecast_run
    UNION ALL BY NAME
    SELECT *, false AS logged FROM run_status_feed
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY forecast_run_id
    ORDER BY
        run_timestamp DESC, status = 'pending', status = 'running', logged DESC, model_name DESC,
        data_as_of_month DESC, forecasting_periods DESC, time_grain DESC, forecast_name DESC,
        status DESC, rows_inserted DESC, start_timestamp DESC, end_timestamp DESC,
        error_message DESC, executed_by DESC
)
