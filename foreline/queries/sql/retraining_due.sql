-- Each enabled model against its last trainings.
-- uses: input_ends
WITH last_trainings AS (
    SELECT * FROM forecast_training
    QUALIFY training_timestamp = max(training_timestamp) OVER (PARTITION BY lower(model_name))
)
SELECT
    r.model_name,
    input_end,
    max(training_timestamp) AS trained_at,
    max(training_end_date) AS trained_through,
    CASE
        WHEN trained_at IS NULL THEN 'never_trained'
        WHEN NOT bool_or(
            lower(t.input_ref) = lower(r.input_ref)
            AND lower(t.series_colname) = lower(r.series_colname)
            AND lower(t.timestamp_colname) = lower(r.timestamp_colname)
            AND lower(t.target_colname) = lower(r.target_colname)
        ) THEN 'config_changed'
        WHEN input_end > coalesce(trained_through, '-infinity') THEN 'new_data'
        ELSE 'current'
    END AS reason
FROM forecast_registry r
LEFT JOIN input_ends e ON e.model_name = r.model_name
LEFT JOIN last_trainings t ON lower(t.model_name) = lower(r.model_name)
WHERE enabled
GROUP BY r.model_name, input_end
