-- Logged predictions with the actual that came later.
-- uses: forecast_history, mean_actuals
SELECT
    a.model_name, horizon_periods, actual, COLUMNS('^yhat.*')::DOUBLE AS "\0",
    yhat::DOUBLE - actual AS miss
FROM forecast_history f
JOIN mean_actuals a
    ON lower(a.model_name) = lower(f.model_name)
    AND a.series = lower(f.series)
    AND period = forecast_date
WHERE yhat IS NOT NULL
