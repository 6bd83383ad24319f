-- The registry's answer for every model name in the logs.
WITH requests (requested_name) AS (
    SELECT model_name FROM forecast_run UNION SELECT model_name FROM forecast_training
),
outcomes AS (
    SELECT
        requested_name,
        CASE
            WHEN count(model_name) = 0 THEN 'unknown'
            WHEN count(*) FILTER (enabled) = 0 THEN 'disabled'
            WHEN count(*) FILTER (enabled) = 1 THEN 'found'
            ELSE 'ambiguous'
        END AS outcome
    FROM requests LEFT JOIN forecast_registry ON lower(model_name) = lower(requested_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (enabled)
FROM outcomes
LEFT JOIN forecast_registry
    ON lower(model_name) = lower(requested_name) AND enabled AND outcome = 'found'
