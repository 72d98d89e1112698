-- Aggregation: GROUP BY, HAVING, COUNT(DISTINCT) and exact decimal sums.
SELECT l_returnflag,
       l_linestatus,
       COUNT(*) AS n_rows,
       COUNT(DISTINCT l_orderkey) AS n_orders,
       CAST(SUM(CAST(l_quantity AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS qty,
       AVG(l_discount) AS avg_disc
FROM lineitem
GROUP BY l_returnflag, l_linestatus
HAVING COUNT(*) >= 10
