SELECT
    to_date(run_timestamp) AS run_date,
    model_name,
    count(*) AS total_runs,
    count_if(status = 'completed') AS successful_runs,
    count_if(status = 'failed') AS failed_runs,
    avg(rows_inserted) AS avg_rows_per_run,
    max(rows_inserted) AS max_rows,
    min(rows_inserted) AS min_rows
FROM forecast_run
GROUP BY ALL
ORDER BY run_date DESC, model_name
