-- The size and last period of each reported series.
-- uses: actuals_long
SELECT model_name, series, count(*) AS actual_rows, max(period) AS last_actual_period
FROM actuals_long
WHERE series IS NOT NULL
GROUP BY ALL
