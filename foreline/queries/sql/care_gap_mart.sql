-- The five mart metrics per center and month.
-- uses: care_gaps_by_center, center_visits
SELECT
    g.fqhc AS fqhc_short,
    gap_month AS report_month,
    (sum(open_care_gaps_count) OVER (PARTITION BY g.fqhc ORDER BY gap_month))::BIGINT
        AS backlog_open_care_gaps,
    open_care_gaps_count AS eligible_open_care_gaps,
    closed_care_gaps_count AS eligible_closed_care_gaps,
    closed_care_gaps_count / nullif(open_care_gaps_count + closed_care_gaps_count, 0)
        AS closure_rate,
    coalesce(visits, 0)::BIGINT AS er_visit_count
FROM care_gaps_by_center g
LEFT JOIN (
    SELECT fqhc_short, visit_month, sum(total_ed_visits) AS visits FROM center_visits GROUP BY ALL
) v ON v.fqhc_short = g.fqhc AND visit_month = gap_month
