-- Center months with facts loaded on or after the 8th of the next month.
-- uses: member_gaps
SELECT
    dim_accountable_fqhc_key,
    gap_month,
    count(*) FILTER (late) AS late_rows,
    coalesce(sum(total_open_care_gaps) FILTER (NOT late), 0)::BIGINT AS first_reported,
    coalesce(sum(total_open_care_gaps), 0)::BIGINT AS restated,
    (restated - first_reported) / nullif(first_reported, 0) AS change_ratio,
    max(loaded_at::DATE - gap_date)::INT AS max_delay_days
FROM (SELECT *, loaded_at >= gap_month + INTERVAL '1 month 7 days' AS late FROM member_gaps)
GROUP BY dim_accountable_fqhc_key, gap_month
HAVING late_rows > 0
