-- Top-k: the ${k} largest orders, ties broken by key. The LIMIT runs as a
-- per-partition top-k merged once; positions are numbered on those rows only.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INT) AS pos,
       o_orderkey,
       o_totalprice
FROM (
  SELECT o_orderkey, o_totalprice FROM orders
  WHERE o_totalprice IS NOT NULL
  ORDER BY o_totalprice DESC, o_orderkey
  LIMIT ${k}
) top
