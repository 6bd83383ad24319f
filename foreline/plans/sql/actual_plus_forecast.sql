WITH {inputs}, actuals AS ({actuals}), input_ends AS ({input_ends})
SELECT
    model_name,
    period,
    lower(series) AS series,
    value,
    false AS is_forecast,
    NULL AS forecast_run_id,
    NULL AS forecast_created_timestamp,
    NULL AS data_as_of_month,
    NULL AS yhat_lower,
    NULL AS yhat_upper
FROM actuals
UNION ALL
SELECT /*+ BROADCAST(input_ends) */
    input_ends.model_name,
    forecast_date,
    lower(series),
    -- Always yhat. Naming top_value makes input_ends need the inputs' measures exactly when the
    -- actuals do, so both share one scan whichever columns the reader selects.
    if(forecast_date > input_end, double(yhat), top_value),
    true,
    forecast_run_id,
    run_timestamp,
    data_as_of_month,
    double(yhat_lower),
    double(yhat_upper)
FROM forecast_latest AS latest
JOIN input_ends ON lower(latest.model_name) = lower(input_ends.model_name)
WHERE forecast_date > input_end
