-- The failures of each check on the four reports.
-- uses: actual_plus_forecast, forecast_latest, run_health, run_summary
WITH nulls AS (
    SELECT 'actual_plus_forecast' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (SELECT model_name, period, series, value, is_forecast FROM actual_plus_forecast)
    UNION ALL BY NAME
    SELECT 'forecast_latest' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (SELECT * EXCLUDE (yhat_lower, yhat_upper) FROM forecast_latest)
    UNION ALL BY NAME
    SELECT 'run_health' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (SELECT * EXCLUDE (avg_rows_per_run, max_rows, min_rows) FROM run_health)
    UNION ALL BY NAME
    SELECT 'run_summary' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (
        SELECT * EXCLUDE (rows_inserted, runtime_seconds, executed_by, error_message)
        FROM run_summary
    )
)
SELECT relation, column_name, 'not_null' AS check_name, failures
FROM nulls UNPIVOT (failures FOR column_name IN (* EXCLUDE (relation)))
UNION ALL
SELECT 'forecast_latest', 'forecast_id', 'unique', count(*)
FROM (SELECT 1 FROM forecast_latest GROUP BY forecast_id HAVING count(forecast_id) > 1)
UNION ALL
SELECT 'run_summary', 'forecast_run_id', 'unique', count(*)
FROM (SELECT 1 FROM run_summary GROUP BY forecast_run_id HAVING count(forecast_run_id) > 1)
UNION ALL
SELECT 'actual_plus_forecast', 'is_forecast', 'accepted_values', count(*)
FROM actual_plus_forecast WHERE is_forecast NOT IN (true, false)
UNION ALL
SELECT 'run_summary', 'status', 'accepted_values', count(*)
FROM run_summary WHERE status NOT IN ('completed', 'failed')
