-- Grouping sets: CUBE over status and priority with the grouping id.
SELECT o_orderstatus,
       o_orderpriority,
       CAST(GROUPING_ID(o_orderstatus, o_orderpriority) AS INT) AS gid,
       COUNT(*) AS n,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total
FROM orders
GROUP BY o_orderstatus, o_orderpriority WITH CUBE
