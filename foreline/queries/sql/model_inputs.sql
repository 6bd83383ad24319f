-- Every input row of every enabled model: all measures of all inputs, matched to the registry.
-- uses: members_by_plan, care_gaps_by_center, utilization_by_center, care_gap_mart
WITH measures (input_ref, layout, series, period, target, value) AS (
    SELECT 'members_by_plan', 'health_plan/vb_report_month', *
    FROM (SELECT health_plan, vb_report_month, 'member_count', member_count FROM members_by_plan)
    UNION ALL
    SELECT 'care_gaps_by_center', 'fqhc/gap_month', fqhc, gap_month, target, value
    FROM care_gaps_by_center
    UNPIVOT INCLUDE NULLS (value FOR target IN (* EXCLUDE (fqhc, gap_month)))
    UNION ALL
    SELECT 'utilization_by_center', 'fqhc/visit_month', fqhc, visit_month, target, value
    FROM utilization_by_center
    UNPIVOT INCLUDE NULLS (value FOR target IN (* EXCLUDE (fqhc, visit_month)))
    UNION ALL
    SELECT 'care_gap_mart', 'fqhc_short/report_month', fqhc_short, report_month, target, value
    FROM care_gap_mart
    UNPIVOT INCLUDE NULLS (value FOR target IN (* EXCLUDE (fqhc_short, report_month)))
    UNION ALL
    SELECT 'clinic_monthly', 'clinic/report_month', clinic, report_month, target, value
    FROM clinic_monthly
    UNPIVOT INCLUDE NULLS (value FOR target IN (visit_count, no_show_rate, referral_count))
    UNION ALL
    SELECT 'nurse_line_daily', 'line_id/call_date', *
    FROM (SELECT line_id::VARCHAR, call_date, 'call_count', call_count FROM nurse_line_daily)
)
SELECT model_name, time_grain, forecast_periods, series, period, value::DOUBLE AS value
FROM forecast_registry JOIN measures USING (input_ref)
WHERE enabled
    AND layout = lower(series_colname || '/' || timestamp_colname)
    AND target = lower(target_colname)
