-- Arithmetic and casts under Hive-compatible defaults: bad operations
-- give NULL instead of failing the job.
SELECT o_orderkey,
       o_totalprice / (o_orderkey % 3) AS ratio,
       CAST(o_orderpriority AS INT) AS as_int,
       o_orderkey % 0 AS key_mod
FROM orders
