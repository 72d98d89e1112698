-- Table sinks: create-as-select, insert into, dynamic partitioned overwrite
-- and a multi-insert, all into partitioned Parquet tables under ${location}.
DROP TABLE IF EXISTS order_days;
DROP TABLE IF EXISTS big_orders;
CREATE TABLE order_days
USING parquet
PARTITIONED BY (o_orderstatus)
LOCATION '${location}/order_days'
AS SELECT o_orderkey, o_totalprice, o_orderstatus FROM orders WHERE o_totalprice < 100000;
INSERT INTO order_days
SELECT o_orderkey, o_totalprice, o_orderstatus FROM orders
WHERE o_totalprice >= 100000 AND o_orderstatus = 'F';
CREATE TABLE big_orders (o_orderkey BIGINT, o_totalprice DOUBLE, o_orderstatus STRING)
USING parquet
LOCATION '${location}/big_orders';
-- One scan of orders feeds both targets; the dynamic overwrite replaces
-- only the partitions it writes (here: O).
FROM orders
INSERT OVERWRITE TABLE order_days PARTITION (o_orderstatus)
  SELECT o_orderkey, o_totalprice, o_orderstatus WHERE o_orderstatus = 'O' AND o_totalprice >= 100000
INSERT OVERWRITE TABLE big_orders
  SELECT o_orderkey, o_totalprice, o_orderstatus WHERE o_totalprice > 400000;
SELECT o_orderkey, o_totalprice, o_orderstatus FROM order_days
