-- The current predictions after the last actual of their own series.
-- uses: reported_forecast, series_ends
SELECT
    model_name, series, forecast_date AS period, yhat AS value, forecast_run_id, last_actual_period,
    forecast_date <= input_end AS fills_hole
FROM reported_forecast JOIN series_ends USING (model_name, series)
WHERE forecast_date > last_actual_period
