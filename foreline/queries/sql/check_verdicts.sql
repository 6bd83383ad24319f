-- All checks summed up per relation.
-- uses: check_history_tables, check_training_inputs, check_report_views
SELECT
    relation,
    count(*) AS checks,
    count(*) FILTER (c.failures > 0) AS failed_checks,
    sum(c.failures)::BIGINT AS failures,
    failed_checks = 0 AS passed
FROM (
    FROM check_history_tables UNION ALL FROM check_training_inputs UNION ALL FROM check_report_views
) c
GROUP BY relation
