-- One row per lower-cased model and training time.
SELECT
    lower(model_name) AS model_key,
    training_timestamp,
    max(training_rows) AS training_rows,
    max(training_end_date) AS trained_through
FROM forecast_training
GROUP BY ALL
