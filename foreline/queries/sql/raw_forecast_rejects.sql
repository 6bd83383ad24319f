-- The raw predictions of new runs that cannot be stored.
SELECT
    *,
    CASE WHEN series IS NULL THEN 'no_series' WHEN ts IS NULL THEN 'no_time' ELSE 'bad_forecast' END
        AS reason,
    count(*) AS copies
FROM forecast_raw ANTI JOIN forecast_output USING (forecast_run_id)
WHERE series IS NULL OR ts IS NULL OR (isfinite(forecast) AND abs(forecast) < 1e29) IS NOT true
GROUP BY ALL
