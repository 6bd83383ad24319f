-- Three one-step predictions of every value and of the month after the last.
-- uses: clinic_values
WITH extended AS (
    SELECT clinic, t, y FROM clinic_values
    UNION ALL
    SELECT clinic, max(t) + 1, NULL FROM clinic_values GROUP BY clinic HAVING count(*) >= 24
),
predicted AS (
    SELECT
        *,
        lag(y) OVER by_month AS by_last,
        avg(y) OVER (by_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS by_mean,
        coalesce(lag(y) OVER (PARTITION BY clinic, (t % 12 + 12) % 12 ORDER BY t), by_last)
            AS by_season
    FROM extended
    WINDOW by_month AS (PARTITION BY clinic ORDER BY t)
),
scored AS (
    SELECT
        *,
        avg(abs(by_last - y)) OVER recent AS last_mae,
        avg(abs(by_mean - y)) OVER recent AS mean_mae,
        avg(abs(by_season - y)) OVER recent AS seasonal_mae,
        least(last_mae, mean_mae, seasonal_mae) + 1e-6 AS good_enough
    FROM predicted
    WINDOW recent AS (PARTITION BY clinic ORDER BY t ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT
    clinic,
    last_mae,
    mean_mae,
    seasonal_mae,
    CASE WHEN last_mae <= good_enough THEN 'last' WHEN mean_mae <= good_enough THEN 'mean'
        ELSE 'seasonal' END AS best_method,
    (DATE '2020-01-01' + to_months(t))::DATE AS forecast_date,
    CASE best_method WHEN 'last' THEN by_last WHEN 'mean' THEN by_mean ELSE by_season END AS yhat
FROM scored
WHERE y IS NULL
