-- Predictions with the details of their logged run.
SELECT forecast_output.*, run_timestamp, data_as_of_month, forecasting_periods, time_grain
FROM forecast_output JOIN forecast_run USING (forecast_run_id)
