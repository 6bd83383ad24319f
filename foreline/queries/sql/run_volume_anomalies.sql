-- Completed runs far from the median of the five before them.
WITH compared AS (
    SELECT
        forecast_run_id, model_name, run_timestamp, rows_inserted,
        median(rows_inserted::DOUBLE) OVER recent AS baseline_rows
    FROM forecast_run
    WHERE status = 'completed' AND rows_inserted IS NOT NULL
    WINDOW recent AS (
        PARTITION BY model_name ORDER BY run_timestamp, forecast_run_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER recent >= 3
)
SELECT *, if(rows_inserted < baseline_rows / 2, 'drop', 'jump') AS kind
FROM compared
WHERE rows_inserted NOT BETWEEN baseline_rows / 2 AND baseline_rows * 2
