-- The size of every relation after a build that trains nothing.
-- uses: actual_plus_forecast, run_summary, run_health
SELECT 'forecast_training' AS relation, 0::BIGINT AS row_count
UNION ALL SELECT 'forecast_registry', count(*) FROM forecast_registry
UNION ALL SELECT 'forecast_output', count(*) FROM forecast_output
UNION ALL SELECT 'forecast_run', count(*) FROM forecast_run
UNION ALL SELECT 'members_by_plan', count(*) FROM members_by_plan
UNION ALL SELECT 'care_gaps_by_center', count(*) FROM care_gaps_by_center
UNION ALL SELECT 'utilization_by_center', count(*) FROM utilization_by_center
UNION ALL SELECT 'care_gap_mart', count(*) FROM care_gap_mart
UNION ALL SELECT 'forecast_latest', count(*) FROM forecast_latest
UNION ALL SELECT 'actual_plus_forecast', count(*) FROM actual_plus_forecast
UNION ALL SELECT 'run_summary', count(*) FROM run_summary
UNION ALL SELECT 'run_health', count(*) FROM run_health
