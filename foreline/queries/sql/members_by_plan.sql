-- Distinct members per report date and plan.
SELECT vb_report_month, health_plan, count(dim_member_key) AS member_count
FROM (SELECT DISTINCT vb_report_month, health_plan, dim_member_key FROM fact_care_gap_ff)
GROUP BY ALL
