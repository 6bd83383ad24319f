-- All calls of each nurse line.
SELECT line_id, sum(call_count) AS calls
FROM nurse_line_daily
GROUP BY line_id
