-- The input rows of named series with at least 12 rows.
-- uses: model_inputs
SELECT model_name, series, period, value
FROM model_inputs
QUALIFY count(series) OVER (PARTITION BY model_name, series) >= 12
