-- Each training's size against the one before.
-- uses: distinct_trainings
SELECT
    model_key AS model_name,
    training_timestamp,
    training_rows,
    lag(training_timestamp) OVER model AS previous_timestamp,
    lag(training_rows) OVER model AS previous_rows,
    training_rows - previous_rows AS row_change,
    row_change / nullif(previous_rows, 0) AS change_ratio,
    coalesce(row_change < 0, false) AS shrank
FROM distinct_trainings
WINDOW model AS (PARTITION BY model_key ORDER BY training_timestamp)
