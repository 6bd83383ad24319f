-- The five grains. Period 0 of each starts on 2001-01-01, a Monday.
SELECT *, DATE '2001-01-01' AS day_zero
FROM (VALUES
    ('daily', 'day', INTERVAL 1 DAY, 7),
    ('weekly', 'week', INTERVAL 7 DAY, 52),
    ('monthly', 'month', INTERVAL 1 MONTH, 12),
    ('quarterly', 'quarter', INTERVAL 3 MONTH, 4),
    ('yearly', 'year', INTERVAL 12 MONTH, 1)
) AS listed (time_grain, unit, step, season)
