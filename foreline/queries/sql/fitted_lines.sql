-- Least-squares predictions for the registry's series and for the centers' visits at every grain.
-- uses: training_scope, grains
WITH visits AS (
    SELECT *, max(visit_date) OVER () AS last_day, unnest((SELECT list(unit) FROM grains)) AS unit
    FROM fact_high_utilizer
    WHERE dim_fqhc_key IS NOT NULL AND visit_date IS NOT NULL AND total_ed_visits IS NOT NULL
),
inputs AS (
    SELECT model_name, time_grain, series, forecast_periods, period, value AS y
    FROM training_scope JOIN forecast_registry USING (model_name)
    WHERE period IS NOT NULL AND isfinite(value)
    UNION ALL
    SELECT
        NULL, time_grain, dim_fqhc_key::VARCHAR, 12, date_trunc(unit, visit_date)::DATE AS period,
        sum(total_ed_visits)
    FROM visits JOIN grains USING (unit)
    WHERE period + step <= last_day + 1
    GROUP BY time_grain, dim_fqhc_key, period
    QUALIFY count(*) OVER (PARTITION BY time_grain, dim_fqhc_key)
        >= if(time_grain = 'yearly', 3, 12)
),
observed AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY model_name, time_grain, series) AS id,
        date_diff(unit, day_zero, date_trunc(unit, period)) AS t,
        (t % season + season) % season AS place
    FROM inputs JOIN grains USING (time_grain)
),
slotted AS (
    SELECT *, if(count(DISTINCT place) FILTER (seen >= 2) OVER one = season, season, 1) AS slots
    FROM (SELECT *, count(*) OVER (PARTITION BY id, place) AS seen FROM observed)
    WINDOW one AS (PARTITION BY id)
),
centered AS (
    SELECT *, place % slots AS slot, avg(t) OVER one AS t_mean, avg(y) OVER one AS y_mean
    FROM slotted
    WINDOW one AS (PARTITION BY id, place % slots)
),
lines AS (
    SELECT DISTINCT ON (id, slot)
        *,
        max(t) OVER one AS last_t,
        sum((t - t_mean) * (y - y_mean)) OVER one
            / nullif(sum((t - t_mean) ** 2) OVER one, 0) AS slope
    FROM centered
    WINDOW one AS (PARTITION BY id)
)
SELECT
    model_name,
    time_grain,
    series,
    h::INT AS horizon_periods,
    (day_zero + step * (last_t + h))::DATE AS forecast_date,
    y_mean + coalesce(slope, 0) * (last_t + h - t_mean) AS yhat
FROM (SELECT *, unnest(generate_series(1, forecast_periods)) AS h FROM lines)
WHERE (last_t + h - slot) % slots = 0
