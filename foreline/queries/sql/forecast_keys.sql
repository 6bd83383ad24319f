-- Per run, the stored ids that are not the hash of their row.
SELECT
    forecast_run_id,
    model_name,
    count(*) AS stored_rows,
    count(*) FILTER (forecast_id != md5(concat_ws(
        '-', forecast_run_id, coalesce(series, '<null>'), coalesce(forecast_date::VARCHAR, '<null>')
    ))) AS wrong_keys
FROM forecast_output
GROUP BY ALL
