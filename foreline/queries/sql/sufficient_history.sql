-- The size, span and training outcome of every series.
-- uses: model_inputs
SELECT
    model_name,
    series,
    count(*) AS row_count,
    count(period) FILTER (isfinite(value)) AS usable_rows,
    count(DISTINCT period) AS distinct_periods,
    min(period) AS first_period,
    max(period) AS last_period,
    CASE
        WHEN series IS NULL THEN 'null_series'
        WHEN row_count < 12 THEN 'too_short'
        WHEN usable_rows = 0 THEN 'no_values'
        ELSE 'trained'
    END AS outcome
FROM model_inputs
GROUP BY model_name, series
