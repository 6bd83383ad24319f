-- The failures of each check on the three histories.
WITH nulls AS (
    SELECT 'forecast_output' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (SELECT * EXCLUDE (yhat_lower, yhat_upper) FROM forecast_output)
    UNION ALL BY NAME
    SELECT 'forecast_run' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (
        SELECT forecast_run_id, run_timestamp, forecast_name, status, rows_inserted, start_timestamp
        FROM forecast_run
    )
    UNION ALL BY NAME
    SELECT 'forecast_training' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM forecast_training
)
SELECT relation, column_name, 'not_null' AS check_name, failures
FROM nulls UNPIVOT (failures FOR column_name IN (* EXCLUDE (relation)))
UNION ALL
SELECT 'forecast_output', 'forecast_id', 'unique', count(*)
FROM (SELECT 1 FROM forecast_output GROUP BY forecast_id HAVING count(forecast_id) > 1)
UNION ALL
SELECT 'forecast_run', 'forecast_run_id', 'unique', count(*)
FROM (SELECT 1 FROM forecast_run GROUP BY forecast_run_id HAVING count(forecast_run_id) > 1)
UNION ALL
SELECT 'forecast_run', 'status', 'accepted_values', count(*)
FROM forecast_run WHERE status NOT IN ('pending', 'running', 'completed', 'failed')
UNION ALL
SELECT 'forecast_run', 'rows_inserted', 'expression', count(*)
FROM forecast_run WHERE rows_inserted < 0
UNION ALL
SELECT 'forecast_training', 'model_status', 'accepted_values', count(*)
FROM forecast_training WHERE model_status != 'ACTIVE'
UNION ALL
SELECT 'forecast_training', 'model_type', 'accepted_values', count(*)
FROM forecast_training WHERE model_type != 'SEASONAL_TREND_OLS'
