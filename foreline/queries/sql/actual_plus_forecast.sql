-- Actuals and the predictions after them.
-- uses: actuals_long, forecast_after_actuals
SELECT *, false AS is_forecast FROM actuals_long
UNION ALL BY NAME
SELECT *, true AS is_forecast FROM forecast_after_actuals
