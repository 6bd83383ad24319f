-- One row per prediction or run and missing required value.
WITH flags AS (
    SELECT
        'forecast_output' AS relation, forecast_id AS row_id, forecast_run_id AS run,
        model_name AS model, COLUMNS(* EXCLUDE (yhat_lower, yhat_upper)) IS NULL AS "\0"
    FROM forecast_output
    UNION ALL BY NAME
    SELECT
        'forecast_run' AS relation, forecast_run_id AS row_id, forecast_run_id AS run,
        model_name AS model,
        COLUMNS([
            'forecast_run_id', 'run_timestamp', 'forecast_name', 'status', 'rows_inserted',
            'start_timestamp'
        ]) IS NULL AS "\0"
    FROM forecast_run
)
SELECT relation, column_name, row_id, run AS forecast_run_id, model AS model_name
FROM flags UNPIVOT (missing FOR column_name IN (* EXCLUDE (relation, row_id, run, model)))
WHERE missing
