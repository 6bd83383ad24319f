-- Every month of every clinic, between the nearest values on either side.
-- uses: clinic_values
WITH grid AS (
    SELECT clinic, unnest(generate_series(min(t), max(t))) AS t FROM clinic_values GROUP BY clinic
)
SELECT
    g.clinic,
    (DATE '2020-01-01' + to_months(g.t))::DATE AS report_month,
    if(a.t = g.t, a.y, NULL) AS observed,
    a.y AS carried,
    if(a.t = g.t, a.y, (a.y * (b.t - g.t) + b.y * (g.t - a.t)) / (b.t - a.t)) AS interpolated,
    (g.t - a.t)::INT AS months_since_observed
FROM grid g
ASOF JOIN clinic_values a ON a.clinic = g.clinic AND a.t <= g.t
ASOF JOIN clinic_values b ON b.clinic = g.clinic AND b.t >= g.t
