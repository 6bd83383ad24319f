-- Intervals from the 95% conformal quantile of each model's scaled errors.
-- uses: past_errors, forecast_after_actuals
WITH margins AS (
    SELECT
        model_name,
        count(*) AS calibration_pairs,
        list_sort(list(abs(miss) / greatest(abs(yhat), 1)))[(19 * (count(*) + 1) + 19) // 20]
            AS margin
    FROM past_errors
    GROUP BY model_name
    HAVING count(*) >= 19
)
SELECT
    model_name, series, period, value AS yhat, calibration_pairs, margin,
    value - margin * greatest(abs(value), 1) AS yhat_lower,
    value + margin * greatest(abs(value), 1) AS yhat_upper
FROM forecast_after_actuals JOIN margins USING (model_name)
WHERE value IS NOT NULL
