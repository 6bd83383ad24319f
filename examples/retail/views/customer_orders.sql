-- The orders of known customers, with the customer's nation.
SELECT orders.*, c_nationkey
FROM orders
JOIN customer ON o_custkey = c_custkey
