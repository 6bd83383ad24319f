-- How much each supplier shipped in each month.
SELECT l_suppkey, trunc(l_shipdate, 'month') AS month, sum(l_quantity) AS quantity
FROM lineitem
WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
GROUP BY ALL
