-- What each customer ordered: when last, how often and for how much.
SELECT o_custkey,
       MAX(o_orderdate) AS last_order,
       COUNT(*) AS n_orders,
       SUM(CAST(o_totalprice AS DECIMAL(18, 2))) AS total
FROM orders
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY o_custkey
