-- All rows of the runs that rank best for some model.
-- uses: forecast_history
SELECT * FROM forecast_history
WHERE forecast_run_id IN (
    SELECT last(forecast_run_id ORDER BY data_as_of_month, run_timestamp, forecast_run_id)
    FROM forecast_history
    WHERE data_as_of_month IS NOT NULL
    GROUP BY model_name
)
