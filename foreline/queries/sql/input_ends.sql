-- The last period of each model's input.
-- uses: model_inputs
SELECT model_name, max(period) AS input_end FROM model_inputs GROUP BY ALL
