-- Croston's smoothing, unrolled into one weight per demand.
WITH numbered AS (
    SELECT
        clinic,
        avg(referral_count) AS y,
        row_number() OVER (PARTITION BY clinic ORDER BY date_trunc('month', report_month)) AS place
    FROM clinic_monthly
    WHERE clinic IS NOT NULL AND report_month IS NOT NULL AND referral_count IS NOT NULL
    GROUP BY clinic, date_trunc('month', report_month)
    QUALIFY count(*) OVER (PARTITION BY clinic) >= 12
),
weighted AS (
    SELECT
        clinic,
        y,
        place - lag(place, 1, 0) OVER oldest_first AS wait,
        if(row_number() OVER oldest_first = 1, 1, 0.1)
            * 0.9 ** (row_number() OVER (PARTITION BY clinic ORDER BY place DESC) - 1) AS weight
    FROM numbered
    WHERE y > 0
    WINDOW oldest_first AS (PARTITION BY clinic ORDER BY place)
)
SELECT
    clinic,
    count(y) AS demands,
    sum(weight * y) AS smoothed_size,
    sum(weight * wait) AS smoothed_interval,
    coalesce(smoothed_size / smoothed_interval, 0) AS yhat
FROM (SELECT DISTINCT clinic FROM numbered) LEFT JOIN weighted USING (clinic)
GROUP BY clinic
