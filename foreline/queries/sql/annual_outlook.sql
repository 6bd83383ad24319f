-- The trend line per calendar year, against the year before.
-- uses: actual_plus_forecast
WITH per_year AS (
    SELECT
        model_name,
        series,
        year(period)::INT AS calendar_year,
        count(*) FILTER (NOT is_forecast) AS actual_rows,
        count(*) FILTER (is_forecast) AS forecast_rows,
        coalesce(sum(value) FILTER (NOT is_forecast), 0) AS actual_total,
        coalesce(sum(value) FILTER (is_forecast), 0) AS forecast_total,
        avg(value) AS mean_value
    FROM actual_plus_forecast
    WHERE series IS NOT NULL AND period IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT *, mean_value / nullif(previous_mean, 0) AS year_ratio
FROM per_year
LEFT JOIN (
    SELECT model_name, series, calendar_year + 1 AS calendar_year, mean_value AS previous_mean
    FROM per_year
) USING (model_name, series, calendar_year)
