-- Error measures per model and horizon.
-- uses: past_errors
SELECT
    model_name,
    horizon_periods,
    count(*) AS pairs,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    sum(abs(miss)) / nullif(sum(abs(actual)), 0) AS wape,
    avg((actual BETWEEN yhat_lower AND yhat_upper)::INT)
        FILTER (yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL) AS coverage
FROM past_errors
GROUP BY ALL
