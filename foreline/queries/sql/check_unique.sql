-- Repeated prediction keys.
SELECT
    forecast_id,
    count(*) AS occurrences,
    count(DISTINCT o) AS versions,
    min(forecast_run_id) AS forecast_run_id
FROM forecast_output o
GROUP BY forecast_id
HAVING count(*) > 1
