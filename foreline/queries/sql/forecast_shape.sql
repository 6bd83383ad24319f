-- Raw predictions as whole numbers, counted per delivered series.
WITH whole AS (
    SELECT
        forecast_run_id, model_name, series AS delivered, ts,
        round(if(isfinite(forecast) AND abs(forecast) < 1e15, forecast, NULL))::BIGINT AS yhat,
        round(if(isfinite(lower_bound) AND abs(lower_bound) < 1e15, lower_bound, NULL))::BIGINT
            AS yhat_lower,
        round(if(isfinite(upper_bound) AND abs(upper_bound) < 1e15, upper_bound, NULL))::BIGINT
            AS yhat_upper
    FROM forecast_raw
)
SELECT
    forecast_run_id,
    model_name,
    trim(delivered, '"') AS series,
    ts::DATE AS forecast_date,
    (row_number() OVER (
        PARTITION BY forecast_run_id, delivered
        ORDER BY ts, yhat, yhat_lower, yhat_upper, model_name
    ))::INT AS horizon_periods,
    yhat,
    yhat_lower,
    yhat_upper
FROM whole
