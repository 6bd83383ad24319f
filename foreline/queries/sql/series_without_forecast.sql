-- Active series without a prediction beyond the actuals.
-- uses: reported_forecast, forecast_after_actuals, series_ends
SELECT
    model_name,
    series,
    actual_rows,
    CASE
        WHEN model_name NOT IN (SELECT model_name FROM reported_forecast) THEN 'no_current_run'
        WHEN EXISTS (
            FROM reported_forecast f WHERE f.model_name = s.model_name AND f.series = s.series
        ) THEN 'expired'
        WHEN actual_rows < 12 THEN 'short_history'
        ELSE 'not_in_run'
    END AS reason
FROM series_ends s
JOIN input_ends USING (model_name)
ANTI JOIN forecast_after_actuals USING (model_name, series)
WHERE last_actual_period = input_end
