-- Statuses and types outside their lists.
WITH bad (relation, column_name, bad_value, seen) AS (
    SELECT 'forecast_run', 'status', status, run_timestamp
    FROM forecast_run WHERE status NOT IN ('pending', 'running', 'completed', 'failed')
    UNION ALL
    SELECT 'forecast_training', 'model_status', model_status, training_timestamp
    FROM forecast_training WHERE model_status != 'ACTIVE'
    UNION ALL
    SELECT 'forecast_training', 'model_type', model_type, training_timestamp
    FROM forecast_training WHERE model_type != 'SEASONAL_TREND_OLS'
)
SELECT * EXCLUDE (seen), count(*) AS failures, min(seen) AS first_seen, max(seen) AS last_seen
FROM bad
GROUP BY ALL
