-- The current predictions after the last actual of their model.
-- uses: reported_forecast
SELECT
    model_name, forecast_date AS period, series, yhat AS value, forecast_run_id,
    run_timestamp AS forecast_created_timestamp, data_as_of_month, yhat_lower, yhat_upper
FROM reported_forecast
WHERE forecast_date > input_end
