-- The last training before each run's start.
-- uses: distinct_trainings
SELECT
    forecast_run_id,
    model_name,
    data_as_of_month,
    training_timestamp AS trained_at,
    trained_through,
    (start_timestamp::DATE - training_timestamp::DATE)::INT AS model_age_days,
    data_as_of_month > trained_through AS is_stale
FROM forecast_run
ASOF LEFT JOIN distinct_trainings
    ON lower(model_name) = model_key AND start_timestamp >= training_timestamp
