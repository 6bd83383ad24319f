-- The month with the largest change between the 12 values before it and the 12 from it on.
-- uses: clinic_values
WITH candidates AS (
    SELECT
        clinic,
        month_start AS shift_month,
        avg(y) OVER (by_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS mean_before,
        avg(y) OVER (by_month ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS mean_after,
        abs(mean_after - mean_before) AS change
    FROM clinic_values
    WINDOW by_month AS (PARTITION BY clinic ORDER BY t)
    QUALIFY count(*) OVER (by_month ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING) = 24
)
SELECT DISTINCT ON (clinic) * EXCLUDE (change), change > abs(mean_before) / 4 + 1e-6 AS is_shift
FROM candidates
QUALIFY change >= max(change) OVER (PARTITION BY clinic) - 1e-6
ORDER BY shift_month
