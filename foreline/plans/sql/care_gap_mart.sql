WITH visits AS (
    SELECT fqhc_short AS fqhc, visit_month AS gap_month, sum(total_ed_visits) AS ed_visits
    FROM visit_sums
    JOIN dim_fqhc USING (dim_fqhc_key)
    GROUP BY ALL
)
SELECT
    fqhc AS fqhc_short,
    gap_month AS report_month,
    sum(open_care_gaps_count) OVER (PARTITION BY fqhc ORDER BY gap_month) AS backlog_open_care_gaps,
    open_care_gaps_count AS eligible_open_care_gaps,
    closed_care_gaps_count AS eligible_closed_care_gaps,
    try_divide(closed_care_gaps_count, open_care_gaps_count + closed_care_gaps_count)
        AS closure_rate,
    zeroifnull(ed_visits) AS er_visit_count
FROM care_gaps_by_center
LEFT JOIN visits USING (fqhc, gap_month)
