-- ROWS and RANGE frames: trailing seven-day revenue, three-order average.
-- One customer may hold a large share of all orders, so frames stay within weeks.
WITH weekly AS (
  SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
         FLOOR(DATEDIFF(o_orderdate, DATE'1970-01-01') / 7) AS week
  FROM orders
  WHERE o_orderdate IS NOT NULL
),
-- Seven days reach back into the week before, so each order is seen from the next week too.
revenue AS (
  SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice, week + later AS week, later,
         SUM(o_totalprice) OVER (
           PARTITION BY o_custkey, week + later ORDER BY o_orderdate
           RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS sum_7d
  FROM weekly
  LATERAL VIEW EXPLODE(ARRAY(0, 1)) l AS later
),
averages AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY o_custkey, week ORDER BY o_orderdate, o_orderkey) AS nth,
         COUNT(*) OVER (PARTITION BY o_custkey, week) AS n_week,
         AVG(o_totalprice) OVER (
           PARTITION BY o_custkey, week ORDER BY o_orderdate, o_orderkey
           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3
  FROM revenue
  WHERE later = 0
),
-- What stands before a week's first two orders is among the last two of earlier weeks.
edges AS (
  SELECT o_orderkey, sum_7d, nth,
         AVG(o_totalprice) OVER (
           PARTITION BY o_custkey ORDER BY week, nth
           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3
  FROM averages
  WHERE nth <= 2 OR nth > n_week - 2
)
SELECT o_orderkey, sum_7d, avg_3 FROM averages WHERE nth > 2
UNION ALL
SELECT o_orderkey, sum_7d, avg_3 FROM edges WHERE nth <= 2
