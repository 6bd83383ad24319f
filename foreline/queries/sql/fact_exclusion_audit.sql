-- Care-gap facts by the first filter that drops them.
WITH screened AS (
    SELECT
        *,
        date_trunc('month', gap_date)::DATE AS gap_month,
        CASE
            WHEN gap_date IS NULL THEN 'no_date'
            WHEN dim_member_key IS NULL OR dim_member_key = -1 THEN 'no_member'
            WHEN gap_date >= DATE '2025-03-01' THEN 'after_cutoff'
            WHEN dim_fqhc_key IS NULL THEN 'unknown_center'
            WHEN fqhc_short IS NULL THEN 'unnamed_center'
        END AS dropped
    FROM fact_care_gaps LEFT JOIN dim_fqhc ON dim_fqhc_key = dim_accountable_fqhc_key
),
lengths AS (
    SELECT fqhc_short, count(DISTINCT gap_month) AS month_count
    FROM screened WHERE dropped IS NULL GROUP BY ALL
)
SELECT
    coalesce(dropped, if(month_count < 12, 'short_history', 'trained')) AS outcome,
    gap_month,
    count(*) AS fact_rows,
    coalesce(sum(total_open_care_gaps), 0)::BIGINT AS open_gaps
FROM screened LEFT JOIN lengths USING (fqhc_short)
GROUP BY ALL
