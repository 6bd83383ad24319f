-- How many customers of each nation ordered in each quarter.
SELECT c_nationkey, trunc(o_orderdate, 'quarter') AS quarter, count(DISTINCT o_custkey) AS customers
FROM customer_orders
WHERE c_nationkey IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY ALL
