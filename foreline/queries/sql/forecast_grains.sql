-- The predictions for the centers' visits at every grain.
-- uses: fitted_lines
SELECT time_grain, series::BIGINT AS dim_fqhc_key, horizon_periods, forecast_date, yhat
FROM fitted_lines
WHERE model_name IS NULL
