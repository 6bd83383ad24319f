-- Every record copied into every later month, of which each member's latest counts.
-- uses: member_gaps
WITH copies AS (
    SELECT
        *,
        unnest(generate_series(gap_month, DATE '2025-02-01', INTERVAL 1 MONTH))::DATE
            AS report_month
    FROM member_gaps
),
standings AS (
    SELECT * FROM copies
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dim_member_key, report_month
        ORDER BY gap_date DESC, loaded_at DESC, total_open_care_gaps DESC NULLS LAST,
            dim_accountable_fqhc_key DESC NULLS LAST
    )
)
SELECT
    dim_accountable_fqhc_key,
    report_month,
    count(*) AS member_count,
    count(*) FILTER (gap_month < report_month) AS carried_members,
    coalesce(sum(total_open_care_gaps), 0)::BIGINT AS open_gaps
FROM standings
GROUP BY ALL
