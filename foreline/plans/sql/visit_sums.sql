SELECT
    dim_fqhc_key,
    trunc(visit_date, 'month') AS visit_month,
    sum(total_ed_visits) AS total_ed_visits,
    sum(total_avoidable_ed_visits) AS total_avoidable_ed_visits,
    sum(total_ip_stays) AS total_ip_stays,
    sum(total_readmissions) AS total_readmissions
FROM fact_high_utilizer
WHERE visit_date IS NOT NULL
GROUP BY ALL
