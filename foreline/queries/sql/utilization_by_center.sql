-- Hospital use per month and center full name.
-- uses: center_visits
SELECT visit_month, fqhc, sum(COLUMNS('^total_.*'))::BIGINT AS "\0"
FROM center_visits
GROUP BY visit_month, fqhc
