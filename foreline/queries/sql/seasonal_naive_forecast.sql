-- The latest value of the same calendar month, or else the latest value.
-- uses: clinic_values
WITH targets AS (
    SELECT clinic, max(month_start) AS last_month, unnest(range(1, 13))::INT AS horizon_periods
    FROM clinic_values GROUP BY clinic HAVING count(*) >= 12
)
SELECT DISTINCT ON (clinic, horizon_periods)
    clinic,
    horizon_periods,
    (last_month + to_months(horizon_periods))::DATE AS forecast_date,
    y AS yhat,
    month_start AS source_month
FROM targets JOIN clinic_values USING (clinic)
ORDER BY month(month_start) = month(forecast_date) DESC, t DESC
