-- Days since each model's last success.
WITH listed AS (
    SELECT lower(model_name) AS model_name, if(bool_or(enabled), 'enabled', 'disabled') AS state
    FROM forecast_registry GROUP BY 1
),
logged AS (
    SELECT
        lower(model_name) AS model_name,
        count(*) AS runs,
        max(run_timestamp) AS last_run_at,
        max(run_timestamp) FILTER (status = 'completed') AS last_success_at
    FROM forecast_run GROUP BY 1
)
SELECT
    model_name,
    coalesce(state, 'unlisted') AS registry_state,
    coalesce(runs, 0) AS total_runs,
    last_run_at,
    last_success_at,
    ((max(last_run_at) OVER ())::DATE - last_success_at::DATE)::INT AS days_silent,
    days_silent IS NULL OR days_silent > 31 AS is_silent
FROM listed FULL JOIN logged USING (model_name)
