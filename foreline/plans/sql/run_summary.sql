SELECT
    forecast_run_id,
    model_name,
    run_timestamp,
    data_as_of_month,
    forecasting_periods,
    status,
    rows_inserted,
    bigint(end_timestamp - TIMESTAMP_NTZ '0001-01-01')
        - bigint(start_timestamp - TIMESTAMP_NTZ '0001-01-01') AS runtime_seconds,
    executed_by,
    error_message
FROM forecast_run
ORDER BY run_timestamp DESC, forecast_run_id
