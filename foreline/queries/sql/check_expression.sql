-- Broken rules per run.
WITH broken (relation, rule_name, forecast_run_id) AS (
    SELECT 'forecast_run', 'rows_not_negative', forecast_run_id
    FROM forecast_run WHERE rows_inserted < 0
    UNION ALL
    SELECT 'forecast_run', 'end_after_start', forecast_run_id
    FROM forecast_run WHERE end_timestamp < start_timestamp
    UNION ALL
    SELECT 'forecast_output', 'bounds_enclose', forecast_run_id
    FROM forecast_output WHERE yhat_lower > yhat OR yhat > yhat_upper
)
SELECT *, count(*) AS failures FROM broken GROUP BY ALL
