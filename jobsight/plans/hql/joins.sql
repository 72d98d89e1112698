-- Joins: inner, left outer, full outer, left semi, not exists, and a
-- broadcast hint. The full outer join takes each nation key of customers
-- once, and customers then meet its result, of a row per nation key. Orders
-- are reduced per customer before they meet customers, so no join partition
-- holds more than one row per customer from that side.
WITH order_counts AS (
  SELECT o_custkey, COUNT(*) AS n_orders FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
),
f_customers AS (
  SELECT DISTINCT o_custkey FROM orders WHERE o_orderstatus = 'F' AND o_custkey IS NOT NULL
),
p_customers AS (
  SELECT DISTINCT o_custkey FROM orders WHERE o_orderstatus = 'P' AND o_custkey IS NOT NULL
),
with_f AS (
  SELECT c.c_custkey FROM customer c LEFT SEMI JOIN f_customers f ON f.o_custkey = c.c_custkey
),
without_p AS (
  SELECT c.c_custkey FROM customer c
  WHERE NOT EXISTS (SELECT 1 FROM p_customers p WHERE p.o_custkey = c.c_custkey)
),
counted AS (
  SELECT c.c_custkey, o.n_orders FROM customer c JOIN order_counts o ON o.o_custkey = c.c_custkey
),
nations AS (
  SELECT k.c_nationkey, n.n_name
  FROM (SELECT DISTINCT c_nationkey FROM customer WHERE c_nationkey IS NOT NULL) k
  FULL OUTER JOIN nation n ON k.c_nationkey = n.n_nationkey
),
customer_nation AS (
  SELECT /*+ BROADCAST(n) */ c.c_custkey, n.n_name
  FROM customer c LEFT OUTER JOIN nations n ON c.c_nationkey = n.c_nationkey
)
SELECT cn.c_custkey,
       cn.n_name,
       COALESCE(o.n_orders, 0) AS n_orders,
       f.c_custkey IS NOT NULL AS has_f,
       p.c_custkey IS NOT NULL AS no_p
FROM customer_nation cn
LEFT OUTER JOIN counted o ON cn.c_custkey = o.c_custkey
LEFT JOIN with_f f ON cn.c_custkey = f.c_custkey
LEFT JOIN without_p p ON cn.c_custkey = p.c_custkey
UNION ALL
SELECT CAST(NULL AS BIGINT), n_name, CAST(0 AS BIGINT), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN)
FROM nations WHERE c_nationkey IS NULL
