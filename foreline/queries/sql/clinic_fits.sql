-- The least-squares fit per clinic and slot: on all rows (null origin), and before each origin.
WITH origins AS (
    SELECT
        *,
        unnest([NULL, '2023-01-01', '2023-07-01', '2024-01-01', '2024-07-01']::DATE[]) AS origin
    FROM clinic_monthly
),
observed AS (
    SELECT
        origin, clinic, visit_count::DOUBLE AS y, month(report_month) - 1 AS of_year,
        (year(report_month) - 2020) * 12 + of_year AS t
    FROM origins
    WHERE origin IS NULL OR report_month < origin
    QUALIFY count(clinic) OVER (PARTITION BY origin, clinic) >= 12 AND t + y IS NOT NULL
),
slotted AS (
    SELECT *, if(count(DISTINCT of_year) FILTER (seen >= 2) OVER one = 12, 12, 1) AS slots
    FROM (SELECT *, count(*) OVER (PARTITION BY origin, clinic, of_year) AS seen FROM observed)
    WINDOW one AS (PARTITION BY origin, clinic)
),
centered AS (
    SELECT
        *, of_year % slots AS slot, count(*) OVER one AS n,
        avg(t) OVER one AS t_mean, avg(y) OVER one AS y_mean, t - t_mean AS dt, y - y_mean AS dy
    FROM slotted
    WINDOW one AS (PARTITION BY origin, clinic, of_year % slots)
),
sloped AS (
    SELECT
        *, count(*) OVER one AS observations, max(t) OVER one AS last_t,
        sum(dt * dt) OVER one AS spread,
        coalesce(sum(dt * dy) OVER one / nullif(spread, 0), 0) AS slope
    FROM centered
    WINDOW one AS (PARTITION BY origin, clinic)
)
SELECT DISTINCT ON (origin, clinic, slot)
    origin, clinic, slot, slots, n, t_mean, spread, slope, observations, last_t,
    y_mean - slope * t_mean AS intercept,
    sum((dy - slope * dt) ** 2) OVER (PARTITION BY origin, clinic)
        / nullif(greatest(observations - slots - 1, 0), 0) AS residual_variance
FROM sloped
