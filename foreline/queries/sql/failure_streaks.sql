-- Failed runs grouped by the number of successes before them.
WITH ordered AS (
    SELECT
        *,
        row_number() OVER runs AS place,
        count(*) FILTER (status = 'completed') OVER runs AS successes,
        lead(run_timestamp) OVER runs AS next_at
    FROM forecast_run
    WHERE status IN ('completed', 'failed')
    WINDOW runs AS (PARTITION BY model_name ORDER BY run_timestamp, forecast_run_id)
)
SELECT
    first(forecast_run_id ORDER BY place) AS first_run_id,
    model_name,
    count(*) AS failed_runs,
    min(run_timestamp) AS first_failed_at,
    max(run_timestamp) AS last_failed_at,
    last(error_message ORDER BY place) AS last_error,
    last(next_at ORDER BY place) AS recovered_at
FROM ordered
WHERE status = 'failed'
GROUP BY model_name, successes
