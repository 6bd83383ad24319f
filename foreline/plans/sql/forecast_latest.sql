WITH winners AS (
    SELECT max(struct(data_as_of_month, run_timestamp, forecast_run_id)) AS best
    FROM forecast_output_outline AS outline
    JOIN forecast_run USING (forecast_run_id)
    WHERE data_as_of_month IS NOT NULL
    GROUP BY outline.model_name
), current_runs AS (
    SELECT forecast_run_id, run_timestamp, data_as_of_month, forecasting_periods, time_grain
    FROM forecast_run
    SEMI JOIN (SELECT best.* FROM winners) USING (forecast_run_id, data_as_of_month)
), holding AS (
    SELECT collect_set(part) AS parts
    FROM forecast_output_outline
    SEMI JOIN current_runs USING (forecast_run_id)
    WHERE part IS NOT NULL
)
SELECT forecast_id, forecast_run_id, * EXCEPT (forecast_id, forecast_run_id, part)
FROM forecast_output_by_part
JOIN current_runs USING (forecast_run_id)
WHERE part IS NULL OR array_contains((SELECT parts FROM holding), part)
