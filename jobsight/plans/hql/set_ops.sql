-- Set operations over customer keys: UNION ALL, UNION, INTERSECT, EXCEPT.
WITH a AS (SELECT o_custkey AS k FROM orders WHERE o_orderstatus = 'F'),
     b AS (SELECT o_custkey AS k FROM orders WHERE o_orderstatus = 'O'),
     c AS (SELECT c_custkey AS k FROM customer)
SELECT 'union_all' AS op, k AS custkey, COUNT(*) AS n
FROM (SELECT k FROM a UNION ALL SELECT k FROM b) u
GROUP BY k
UNION ALL
SELECT 'union', k, CAST(1 AS BIGINT) FROM (SELECT k FROM a UNION SELECT k FROM b) u
UNION ALL
SELECT 'intersect', k, CAST(1 AS BIGINT) FROM (SELECT k FROM a INTERSECT SELECT k FROM b) i
UNION ALL
SELECT 'except', k, CAST(1 AS BIGINT) FROM (SELECT k FROM c EXCEPT SELECT k FROM a) e
