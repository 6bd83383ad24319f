-- The enabled models with their numbers of trainings and runs.
-- uses: distinct_trainings
SELECT
    * EXCLUDE (enabled),
    (SELECT count(*) FROM distinct_trainings WHERE model_key = lower(m.model_name)) AS trainings,
    (SELECT count(*) FROM forecast_run r WHERE lower(r.model_name) = lower(m.model_name)) AS runs
FROM forecast_registry m
WHERE enabled
