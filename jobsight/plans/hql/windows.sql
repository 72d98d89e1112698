-- Window functions over each customer's orders, by date and by price.
-- One customer may hold a large share of all orders. Orders are therefore ranked
-- within a month or a range of prices, and sums over a customer's few months and
-- ranges carry positions and neighbours on from one to the next.
WITH placed AS (
  SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
         TRUNC(o_orderdate, 'MM') AS month,
         o_totalprice - o_totalprice % 1000 AS price_range
  FROM orders
),
months AS (
  SELECT o_custkey, month,
         SUM(COUNT(*)) OVER (PARTITION BY o_custkey) AS n_orders,
         SUM(COUNT(*)) OVER w - COUNT(*) AS n_before,
         LAG(MAX_BY(o_totalprice, STRUCT(o_orderdate, o_orderkey))) OVER w AS price_before,
         LEAD(MIN(o_orderdate)) OVER w AS date_after
  FROM placed
  GROUP BY o_custkey, month
  WINDOW w AS (PARTITION BY o_custkey ORDER BY month ASC NULLS FIRST)
),
price_ranges AS (
  SELECT o_custkey, price_range,
         SUM(COUNT(*)) OVER (PARTITION BY o_custkey ORDER BY price_range DESC NULLS LAST) - COUNT(*) AS n_dearer
  FROM placed
  GROUP BY o_custkey, price_range
),
by_date AS (
  SELECT p.*, m.n_orders, m.price_before, m.date_after,
         m.n_before + ROW_NUMBER() OVER w AS rn,
         ROW_NUMBER() OVER w = 1 AS opens_month,
         LEAD(TRUE) OVER w IS NULL AS closes_month,
         LAG(o_totalprice) OVER w AS price_in_month,
         LEAD(o_orderdate) OVER w AS date_in_month
  FROM placed p
  JOIN months m ON p.o_custkey <=> m.o_custkey AND p.month <=> m.month
  WINDOW w AS (PARTITION BY p.o_custkey, p.month ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey)
)
SELECT o_orderkey,
       d.o_custkey,
       CAST(rn AS INT) AS rn,
       CAST(r.n_dearer + RANK() OVER (PARTITION BY d.o_custkey, d.price_range ORDER BY o_totalprice DESC NULLS LAST) AS INT) AS rnk,
       -- Quarters: the first n_orders % 4 of them have one order more.
       CAST(CASE WHEN rn <= n_orders % 4 * (n_orders DIV 4 + 1) THEN (rn - 1) DIV (n_orders DIV 4 + 1)
                 ELSE (rn - 1 - n_orders % 4) DIV (n_orders DIV 4) END + 1 AS INT) AS tile,
       IF(opens_month, price_before, price_in_month) AS prev_price,
       IF(closes_month, date_after, date_in_month) AS next_date
FROM by_date d
JOIN price_ranges r ON d.o_custkey <=> r.o_custkey AND d.price_range <=> r.price_range
