-- Each clinic's mean visits per month; t counts months from January 2020.
SELECT
    clinic,
    date_trunc('month', report_month)::DATE AS month_start,
    (year(report_month) - 2020) * 12 + month(report_month) - 1 AS t,
    avg(visit_count) AS y
FROM clinic_monthly
WHERE clinic IS NOT NULL AND report_month IS NOT NULL AND visit_count IS NOT NULL
GROUP BY ALL
