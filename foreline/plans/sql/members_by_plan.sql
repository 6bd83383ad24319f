SELECT vb_report_month, health_plan, count(DISTINCT dim_member_key) AS member_count
FROM fact_care_gap_ff
GROUP BY ALL
