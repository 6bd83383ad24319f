-- The dated care-gap records of known members.
SELECT *, date_trunc('month', gap_date)::DATE AS gap_month
FROM fact_care_gaps
WHERE dim_member_key != -1 AND gap_date IS NOT NULL
