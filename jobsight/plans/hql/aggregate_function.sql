-- The registered aggregate functions wmean (weighted mean) and total (sum).
-- Equal discounts of a supplier are added up first, in the tasks that read them, so
-- that the functions see a supplier's few rates instead of all its lines.
SELECT l_suppkey,
       CAST(total(n_lines) AS BIGINT) AS n_lines,
       wmean(l_discount, price) AS avg_discount
FROM (
  SELECT l_suppkey, l_discount, COUNT(*) AS n_lines, SUM(l_extendedprice) AS price
  FROM lineitem
  GROUP BY l_suppkey, l_discount
) rates
GROUP BY l_suppkey
