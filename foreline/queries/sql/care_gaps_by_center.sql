-- Members and gap sums per center short name and month, up to the cutoff.
-- uses: member_gaps
SELECT
    fqhc_short AS fqhc,
    gap_month,
    count(DISTINCT dim_member_key) AS member_count,
    sum(COLUMNS('.*_care_gaps.*'))::BIGINT AS "\0"
FROM member_gaps LEFT JOIN dim_fqhc ON dim_fqhc_key = dim_accountable_fqhc_key
WHERE gap_date < DATE '2025-03-01'
GROUP BY fqhc_short, gap_month
