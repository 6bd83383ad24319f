-- Actuals beyond the bounds of the current forecast.
-- uses: forecast_latest, mean_actuals
WITH pairs AS (
    SELECT forecast_id, a.*, COLUMNS('^yhat.*')::DOUBLE AS "\0"
    FROM (SELECT DISTINCT * FROM forecast_latest WHERE yhat_lower <= yhat_upper) f
    JOIN mean_actuals a
        ON lower(a.model_name) = lower(f.model_name)
        AND a.series = lower(f.series)
        AND period = forecast_date
)
SELECT *, 'below' AS side, yhat_lower - actual AS excess FROM pairs WHERE actual < yhat_lower
UNION ALL
SELECT *, 'above', actual - yhat_upper FROM pairs WHERE actual > yhat_upper
