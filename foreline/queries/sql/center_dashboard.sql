-- The five mart models as columns.
-- uses: actual_plus_forecast
SELECT
    series,
    period,
    is_forecast,
    avg(value) FILTER (model_name = 'mart_backlog') AS backlog,
    avg(value) FILTER (model_name = 'mart_eligible_open') AS eligible_open,
    avg(value) FILTER (model_name = 'mart_eligible_closed') AS eligible_closed,
    avg(value) FILTER (model_name = 'mart_closure_rate') AS closure_rate,
    avg(value) FILTER (model_name = 'mart_er_visits') AS er_visits,
    eligible_closed / nullif(eligible_open + eligible_closed, 0) AS implied_closure_rate
FROM actual_plus_forecast
WHERE series IS NOT NULL AND model_name IN (
    'mart_backlog', 'mart_eligible_open', 'mart_eligible_closed', 'mart_closure_rate',
    'mart_er_visits'
)
GROUP BY series, period, is_forecast
