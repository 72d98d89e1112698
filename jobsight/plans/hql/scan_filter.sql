-- Scans, projections and predicates: CASE, IN, BETWEEN, LIKE, RLIKE, <=>.
SELECT o_orderkey,
       o_orderstatus,
       CASE WHEN o_totalprice >= 200000 THEN 'high'
            WHEN o_totalprice >= 50000 THEN 'mid'
            ELSE 'low' END AS band
FROM orders
WHERE (o_orderpriority LIKE '1%' OR o_orderpriority RLIKE '^[23]-')
  AND o_totalprice BETWEEN 1000 AND 300000
  AND o_orderstatus IN ('F', 'O')
  AND NOT (o_custkey <=> NULL)
