-- Twelve months per clinic with intervals at two levels.
-- uses: clinic_fits
WITH ahead AS (
    SELECT *, unnest(range(last_t + 1, last_t + 13)) AS t FROM clinic_fits WHERE origin IS NULL
),
levels AS (
    SELECT
        *,
        unnest([80, 95]) AS level_percent,
        unnest([1.2815515655446, 1.9599639845401])
            * sqrt(residual_variance * (1 + 1 / n + (t - t_mean) ** 2 / nullif(spread, 0)))
            AS margin
    FROM ahead
    WHERE (t - slot) % slots = 0
)
SELECT
    clinic,
    (t - last_t)::INT AS horizon_periods,
    level_percent,
    (DATE '2020-01-01' + to_months(t))::DATE AS forecast_date,
    intercept + slope * t AS yhat,
    yhat - margin AS yhat_lower,
    yhat + margin AS yhat_upper
FROM levels
