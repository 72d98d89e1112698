-- Orders and line items stored in ${buckets} buckets by order key, and joined bucket
-- by bucket: the stored rows are not dealt out again. Each bucket is one file.
DROP TABLE IF EXISTS order_buckets;
DROP TABLE IF EXISTS line_buckets;
CREATE TABLE order_buckets (
  o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING
)
USING parquet
CLUSTERED BY (o_orderkey) INTO ${buckets} BUCKETS
LOCATION '${location}/order_buckets';
CREATE TABLE line_buckets (
  l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, l_extendedprice DOUBLE,
  l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ
)
USING parquet
CLUSTERED BY (l_orderkey) INTO ${buckets} BUCKETS
LOCATION '${location}/line_buckets';
INSERT OVERWRITE TABLE order_buckets
SELECT /*+ REPARTITION(${buckets}, o_orderkey) */ o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM orders;
INSERT OVERWRITE TABLE line_buckets
SELECT /*+ REPARTITION(${buckets}, l_orderkey) */ l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice,
       l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate
FROM lineitem;
-- A merge join, so that neither side has to fit into memory.
SELECT /*+ MERGE(o, l) */ o.o_orderkey, l.l_linenumber, l.l_quantity, DATEDIFF(l.l_shipdate, o.o_orderdate) AS days_to_ship
FROM order_buckets o
JOIN line_buckets l ON o.o_orderkey = l.l_orderkey
