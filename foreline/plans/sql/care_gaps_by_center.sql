SELECT
    fqhc_short AS fqhc,
    trunc(gap_date, 'month') AS gap_month,
    count(DISTINCT dim_member_key) AS member_count,
    sum(total_open_care_gaps) AS total_open_care_gaps,
    sum(total_closed_care_gaps) AS total_closed_care_gaps,
    sum(open_care_gaps_count) AS open_care_gaps_count,
    sum(closed_care_gaps_count) AS closed_care_gaps_count
FROM fact_care_gaps
LEFT JOIN dim_fqhc ON dim_accountable_fqhc_key = dim_fqhc.dim_fqhc_key
WHERE dim_member_key <> -1 AND gap_date < DATE '{care_gap_cutoff}'
GROUP BY ALL
