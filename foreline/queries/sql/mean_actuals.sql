-- One actual per model, series and period.
-- uses: actuals_long
SELECT model_name, series, period, avg(value) AS actual
FROM actuals_long
WHERE isfinite(value)
GROUP BY ALL
