SELECT
    visit_month,
    fqhc,
    sum(total_ed_visits) AS total_ed_visits,
    sum(total_avoidable_ed_visits) AS total_avoidable_ed_visits,
    sum(total_ip_stays) AS total_ip_stays,
    sum(total_readmissions) AS total_readmissions
FROM visit_sums
LEFT JOIN dim_fqhc USING (dim_fqhc_key)
GROUP BY ALL
