-- What each enabled model is trained on.
-- uses: sufficient_history
SELECT
    model_name,
    input_ref,
    coalesce(sum(row_count), 0)::BIGINT AS training_rows,
    min(first_period) AS training_start_date,
    max(last_period) AS training_end_date,
    count(series) AS series_total,
    count(*) FILTER (outcome = 'trained') AS series_trained
FROM forecast_registry LEFT JOIN sufficient_history USING (model_name)
WHERE enabled
GROUP BY ALL
