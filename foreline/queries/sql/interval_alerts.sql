-- Distinct clinic counts outside the widest current interval of their month.
-- uses: forecast_latest
WITH limits AS (
    SELECT
        lower(series) AS series, forecast_date,
        min(yhat_lower)::DOUBLE AS yhat_lower, max(yhat_upper)::DOUBLE AS yhat_upper
    FROM forecast_latest f
    WHERE model_name = 'clinic_visits' AND f.yhat_lower <= f.yhat_upper
    GROUP BY 1, 2
)
SELECT DISTINCT
    clinic, forecast_date AS report_month, visit_count, yhat_lower, yhat_upper,
    if(visit_count < yhat_lower, 'below', 'above') AS side
FROM clinic_monthly c
JOIN limits ON series = lower(clinic) AND forecast_date = date_trunc('month', c.report_month)
WHERE visit_count NOT BETWEEN yhat_lower AND yhat_upper
