-- Completed runs over three times their model's median runtime.
-- uses: timed_runs
SELECT
    forecast_run_id, model_name, run_timestamp, runtime_seconds,
    median(runtime_seconds::DOUBLE) OVER model AS median_seconds,
    runtime_seconds / nullif(median_seconds, 0) AS slowdown
FROM timed_runs
WHERE status = 'completed' AND runtime_seconds >= 0
WINDOW model AS (PARTITION BY model_name)
QUALIFY count(*) OVER model >= 5 AND runtime_seconds > 3 * median_seconds
