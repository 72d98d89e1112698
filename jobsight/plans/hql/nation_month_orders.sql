-- Orders per nation and month. The cross join of nations and months, both short
-- lists, supplies the pairs without any order.
WITH dated AS (
  SELECT o_custkey, TRUNC(o_orderdate, 'MM') AS month, CAST(o_totalprice AS DECIMAL(18, 2)) AS price
  FROM orders
  WHERE o_orderdate IS NOT NULL
),
per_customer AS (
  SELECT o_custkey, month, COUNT(*) AS n_orders, SUM(price) AS total FROM dated GROUP BY o_custkey, month
),
months AS (
  SELECT EXPLODE(SEQUENCE(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS month FROM dated
),
ordered AS (
  SELECT c.c_nationkey, p.month, SUM(p.n_orders) AS n_orders, SUM(p.total) AS total
  FROM per_customer p
  JOIN customer c ON p.o_custkey = c.c_custkey
  GROUP BY c.c_nationkey, p.month
)
SELECT n.n_nationkey, n.n_name, m.month,
       COALESCE(o.n_orders, 0) AS n_orders,
       CAST(COALESCE(o.total, 0) AS DECIMAL(28, 2)) AS total
FROM nation n
CROSS JOIN months m
LEFT JOIN ordered o ON o.c_nationkey = n.n_nationkey AND o.month = m.month
