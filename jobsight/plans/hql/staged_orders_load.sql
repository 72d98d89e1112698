-- Staged load: orders into a status-partitioned table, then replace
-- partition 'F' with its large orders only; other partitions stay.
SET hive.exec.dynamic.partition.mode=nonstrict;
SET spark.sql.shuffle.partitions=${partitions};
DROP TABLE IF EXISTS order_stage;
CREATE TABLE order_stage (
  o_orderkey BIGINT,
  o_custkey BIGINT,
  o_totalprice DOUBLE,
  o_orderstatus STRING
)
USING parquet
PARTITIONED BY (o_orderstatus)
LOCATION '${location}';
/* full load; statuses: 'F'; 'O'; 'P' */
INSERT INTO order_stage
SELECT o_orderkey, o_custkey, o_totalprice, o_orderstatus FROM orders;
INSERT OVERWRITE TABLE order_stage PARTITION (o_orderstatus = 'F')
SELECT o_orderkey, o_custkey, o_totalprice FROM orders
WHERE o_orderstatus = 'F' AND o_totalprice >= ${min_total};  -- big ones only; keep O and P
SELECT o_orderkey, o_custkey, o_totalprice, o_orderstatus FROM `order_stage`
