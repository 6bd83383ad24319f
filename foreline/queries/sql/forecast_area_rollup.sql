-- The current emergency-visit forecast per area and overall.
-- uses: forecast_latest
WITH per_center AS (
    SELECT lower(series) AS center, forecast_date, avg(yhat::DOUBLE) AS yhat
    FROM forecast_latest
    WHERE model_name = 'center_ed_visits' AND COLUMNS('^(series|forecast_date|yhat)$') IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *, (
        SELECT service_area FROM dim_fqhc WHERE lower(fqhc) = center ORDER BY dim_fqhc_key LIMIT 1
    ) AS service_area
    FROM per_center
)
SELECT 'area' AS rollup_level, service_area, forecast_date, count(*) AS centers, sum(yhat) AS yhat
FROM placed GROUP BY service_area, forecast_date
UNION ALL
SELECT 'network', NULL, forecast_date, count(*), sum(yhat) FROM placed GROUP BY forecast_date
