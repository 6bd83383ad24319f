-- The dated hospital-use records with their center's names.
SELECT *, date_trunc('month', visit_date)::DATE AS visit_month
FROM fact_high_utilizer LEFT JOIN dim_fqhc USING (dim_fqhc_key)
WHERE visit_date IS NOT NULL
