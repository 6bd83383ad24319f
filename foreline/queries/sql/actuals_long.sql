-- The inputs of all enabled models with lower-cased series.
-- uses: model_inputs
SELECT model_name, period, lower(series) AS series, value FROM model_inputs
