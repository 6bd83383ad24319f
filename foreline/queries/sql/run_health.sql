-- Run outcomes and volumes per day and model.
SELECT
    run_timestamp::DATE AS run_date,
    model_name,
    count(*) AS total_runs,
    count(*) FILTER (status = 'completed') AS successful_runs,
    count(*) FILTER (status = 'failed') AS failed_runs,
    avg(rows_inserted) AS avg_rows_per_run,
    max(rows_inserted) AS max_rows,
    min(rows_inserted) AS min_rows
FROM forecast_run
GROUP BY ALL
