-- Orders against their line items: partners missing on either side, and
-- whether an order's total is what its lines come to with discount and tax.
WITH priced AS (
  SELECT l_orderkey,
    CAST(l_extendedprice AS DECIMAL(18,2))
      * (1 - CAST(l_discount AS DECIMAL(4,2)))
      * (1 + CAST(l_tax AS DECIMAL(4,2))) AS price
  FROM lineitem
),
lines AS (
  SELECT l_orderkey, count(*) AS n_lines, CAST(sum(price) AS DECIMAL(38,6)) AS lines_total
  FROM priced
  GROUP BY l_orderkey
),
totals AS (
  SELECT o_orderkey, CAST(o_totalprice AS DECIMAL(18,2)) AS order_total FROM orders
)
SELECT
  coalesce(o_orderkey, l_orderkey) AS order_key,
  CASE WHEN l_orderkey IS NULL THEN 'orders' WHEN o_orderkey IS NULL THEN 'lineitem' ELSE 'both' END AS found_in,
  coalesce(n_lines, 0L) AS n_lines,
  order_total,
  lines_total,
  round(lines_total, 2) = order_total AS agrees
FROM totals FULL OUTER JOIN lines ON o_orderkey = l_orderkey
