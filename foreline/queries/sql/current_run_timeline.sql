-- The runs that no run logged up to their own time outranks.
-- uses: forecast_history
WITH candidates AS (
    SELECT DISTINCT model_name, forecast_run_id, data_as_of_month, run_timestamp AS valid_from
    FROM forecast_history WHERE data_as_of_month IS NOT NULL
)
SELECT *, lead(valid_from) OVER (PARTITION BY model_name ORDER BY valid_from) AS valid_to
FROM candidates c
WHERE NOT EXISTS (
    FROM candidates rival
    WHERE rival.model_name = c.model_name
        AND rival.valid_from <= c.valid_from
        AND (rival.data_as_of_month, rival.valid_from, rival.forecast_run_id)
            > (c.data_as_of_month, c.valid_from, c.forecast_run_id)
)
