-- Errors of the fits and of the seasonal baseline in the year after each origin.
-- uses: clinic_fits, clinic_values
WITH pairs AS (
    SELECT
        origin,
        date_diff('month', origin, month_start)::INT + 1 AS horizon_periods,
        intercept + slope * t - y AS miss,
        y - (
            SELECT known.y FROM clinic_values known
            WHERE known.clinic = v.clinic AND known.month_start < origin
            ORDER BY (known.t - v.t) % 12 = 0 DESC, known.t DESC LIMIT 1
        ) AS naive_miss
    FROM clinic_values v JOIN clinic_fits USING (clinic)
    WHERE (t - slot) % slots = 0 AND horizon_periods BETWEEN 1 AND 12
)
SELECT
    origin, horizon_periods, count(*) AS pairs, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(naive_miss)) AS naive_mae
FROM pairs
GROUP BY ALL
