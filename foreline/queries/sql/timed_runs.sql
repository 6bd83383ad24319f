-- The run log with each run's duration in clock seconds.
SELECT *, (floor(epoch(end_timestamp)) - floor(epoch(start_timestamp)))::BIGINT AS runtime_seconds
FROM forecast_run
