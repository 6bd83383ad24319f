-- The storable raw predictions of new runs, one per run, series and date.
WITH storable AS (
    SELECT
        forecast_run_id, model_name, trim(series, '"') AS series, ts, ts::DATE AS forecast_date,
        forecast,
        if(isfinite(lower_bound) AND abs(lower_bound) < 1e29, lower_bound, NULL) AS low,
        if(isfinite(upper_bound) AND abs(upper_bound) < 1e29, upper_bound, NULL) AS high
    FROM forecast_raw ANTI JOIN forecast_output USING (forecast_run_id)
    WHERE series IS NOT NULL AND ts IS NOT NULL AND isfinite(forecast) AND abs(forecast) < 1e29
),
kept AS (
    SELECT * FROM storable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY forecast_run_id, series, forecast_date
        ORDER BY ts, forecast, low, high, model_name
    )
)
SELECT
    md5(concat_ws('-', forecast_run_id, series, forecast_date)) AS forecast_id,
    forecast_run_id,
    model_name,
    series,
    forecast_date,
    (rank() OVER (PARTITION BY forecast_run_id, series ORDER BY forecast_date))::INT
        AS horizon_periods,
    round(forecast, 9) AS yhat,
    round(low, 9) AS yhat_lower,
    round(high, 9) AS yhat_upper
FROM kept
