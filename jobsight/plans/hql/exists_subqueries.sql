-- Correlated subqueries: EXISTS, IN, NOT EXISTS and scalar subqueries.
-- Orders are reduced to one row per customer before any join, so a
-- customer with a very large share of orders is never one task; NOT
-- EXISTS (unlike NOT IN) plans as a partitioned anti join. Each subquery
-- is a join of its own with memory of its own, so none is written twice.
-- With <=> the totals are formed first; with = all single orders would be
-- sorted and compared with the IN list before.
WITH buyers AS (
  SELECT DISTINCT o_custkey FROM orders WHERE o_custkey IS NOT NULL
),
pending_customers AS (
  SELECT DISTINCT o_custkey FROM orders WHERE o_orderstatus = 'P' AND o_custkey IS NOT NULL
),
customer_totals AS (
  SELECT c.c_custkey,
         (SELECT MAX(o.o_totalprice) FROM orders o WHERE o.o_custkey <=> c.c_custkey) AS max_total
  FROM customer c
  -- IN and EXISTS both say "has an order"; both forms are exercised.
  WHERE c.c_custkey IN (SELECT o_custkey FROM buyers)
    AND EXISTS (SELECT 1 FROM buyers b WHERE b.o_custkey = c.c_custkey)
    AND NOT EXISTS (SELECT 1 FROM pending_customers p WHERE p.o_custkey = c.c_custkey)
)
SELECT c_custkey, max_total, max_total > (SELECT AVG(o_totalprice) FROM orders) AS above_avg
FROM customer_totals
