"""Reference SQL (DuckDB dialect) for the HiveQL acceptance jobs.

Each constant states the expected rows of the matching job in
:mod:`jobsight.plans.acceptance` over the raw tables, independently of
the HiveQL under test (for example the written tables are described by
the rows that must end up in them, not by replaying the writes).
"""

SCAN_FILTER_SQL = """
SELECT o_orderkey, o_orderstatus,
  CASE WHEN o_totalprice >= 200000 THEN 'high' WHEN o_totalprice >= 50000 THEN 'mid' ELSE 'low' END AS band
FROM orders
WHERE (o_orderpriority LIKE '1%' OR regexp_matches(o_orderpriority, '^[23]-'))
  AND o_totalprice BETWEEN 1000 AND 300000 AND o_orderstatus IN ('F', 'O') AND o_custkey IS NOT NULL"""

TABLE_WRITE_SQL = """
SELECT o_orderkey, o_totalprice, o_orderstatus FROM orders
WHERE (o_totalprice < 100000 AND o_orderstatus IS DISTINCT FROM 'O')
   OR (o_totalprice >= 100000 AND o_orderstatus IN ('F', 'O'))"""

STAGED_ORDERS_LOAD_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, o_orderstatus FROM orders
WHERE o_orderstatus IS DISTINCT FROM 'F' OR o_totalprice >= 100000"""

JOINS_SQL = """
WITH oc AS (SELECT o_custkey, count(*) AS n, bool_or(o_orderstatus = 'F') AS f, bool_or(o_orderstatus = 'P') AS p
            FROM orders GROUP BY o_custkey)
SELECT c.c_custkey, n.n_name, COALESCE(oc.n, 0) AS n_orders,
  CASE WHEN c.c_custkey IS NULL THEN NULL ELSE COALESCE(oc.f, false) END AS has_f,
  CASE WHEN c.c_custkey IS NULL THEN NULL ELSE NOT COALESCE(oc.p, false) END AS no_p
FROM customer c FULL OUTER JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN oc ON oc.o_custkey = c.c_custkey"""

AGGREGATES_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS n_rows, count(DISTINCT l_orderkey) AS n_orders,
  CAST(sum(CAST(l_quantity AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS qty, avg(l_discount) AS avg_disc
FROM lineitem GROUP BY 1, 2 HAVING count(*) >= 10"""

WINDOWS_SQL = """
SELECT o_orderkey, o_custkey,
  row_number() OVER w AS rn,
  rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS rnk,
  ntile(4) OVER w AS tile,
  lag(o_totalprice) OVER w AS prev_price,
  lead(o_orderdate) OVER w AS next_date
FROM orders
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey)"""

RANGE_WINDOW_SQL = """
SELECT o_orderkey,
  sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS sum_7d,
  avg(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey
    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3
FROM orders WHERE o_orderdate IS NOT NULL"""

SORT_LIMIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS pos, o_orderkey, o_totalprice
FROM orders WHERE o_totalprice IS NOT NULL
QUALIFY row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) <= 100"""

SET_OPS_SQL = """
WITH a AS (SELECT o_custkey AS k FROM orders WHERE o_orderstatus = 'F'),
     b AS (SELECT o_custkey AS k FROM orders WHERE o_orderstatus = 'O'),
     c AS (SELECT c_custkey AS k FROM customer)
SELECT 'union_all' AS op, k AS custkey, count(*) AS n FROM (SELECT k FROM a UNION ALL SELECT k FROM b) GROUP BY k
UNION ALL SELECT 'union', k, 1 FROM (SELECT k FROM a UNION SELECT k FROM b)
UNION ALL SELECT 'intersect', k, 1 FROM (SELECT k FROM a INTERSECT SELECT k FROM b)
UNION ALL SELECT 'except', k, 1 FROM (SELECT k FROM c EXCEPT SELECT k FROM a)"""

SCALARS_SQL = r"""
SELECT event_id,
  upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS etype,
  CAST(ts AS DATE) AS day,
  CAST(CAST(ts AS DATE) + INTERVAL 30 DAY AS DATE) AS day_plus,
  CAST(weekofyear(ts) AS INTEGER) AS wk,
  TRY_CAST(CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS BIGINT) AS k,
  ((user_id % 7) + 7) % 7 AS bucket,
  string_split(event_type, 'i') AS parts,
  MAP {'a': '1', 'b': '2'} AS kv,
  round(value, 1) AS v2
FROM events"""

UDFS_SQL = """
WITH e AS (
  SELECT event_id, value, event_type,
    CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS jk,
    CASE WHEN json_valid(props) THEN json_extract_string(props, '$.j') END AS jj
  FROM events
)
SELECT event_id, elem, CASE WHEN value IS NULL THEN NULL WHEN value >= 10 THEN 'big' ELSE 'small' END AS tier
FROM e, unnest(list_concat([jk, jj],
  list_filter([substr(event_type, 1, 1), substr(event_type, 2, 1), substr(event_type, 3, 1)], lambda c: c <> '')))
  AS t(elem)"""

GROUPING_SETS_SQL = """
SELECT o_orderstatus, o_orderpriority, CAST(grouping_id(o_orderstatus, o_orderpriority) AS INTEGER) AS gid,
  count(*) AS n, CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total
FROM orders GROUP BY CUBE (o_orderstatus, o_orderpriority)"""

PERCENTILE_SQL = """
SELECT o_orderstatus, count(*) AS n, quantile_cont(o_totalprice, 0.5) AS p50, quantile_cont(o_totalprice, 0.9) AS p90
FROM orders WHERE o_totalprice IS NOT NULL GROUP BY 1"""

EXISTS_SUBQUERIES_SQL = """
WITH m AS (SELECT o_custkey, max(o_totalprice) AS max_total FROM orders GROUP BY 1)
SELECT c.c_custkey, m.max_total, m.max_total > (SELECT avg(o_totalprice) FROM orders) AS above_avg
FROM customer c JOIN m ON m.o_custkey = c.c_custkey
WHERE c.c_custkey NOT IN (SELECT o_custkey FROM orders WHERE o_orderstatus = 'P' AND o_custkey IS NOT NULL)"""

DISTRIBUTE_SORT_SQL = "SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem"

LENIENT_DEFAULTS_SQL = """
SELECT o_orderkey,
  CASE WHEN o_orderkey % 3 = 0 THEN NULL ELSE o_totalprice / (o_orderkey % 3) END AS ratio,
  TRY_CAST(o_orderpriority AS INTEGER) AS as_int,
  CAST(NULL AS BIGINT) AS key_mod
FROM orders"""

TABLE_FORMATS_SQL = """
SELECT format, event_id, ts, user_id, event_type, value, props
FROM events, (VALUES ('orc'), ('text')) f(format)"""

ORDER_LINE_RECONCILIATION_SQL = """
SELECT k AS order_key,
  CASE WHEN k NOT IN (SELECT l_orderkey FROM lineitem) THEN 'orders'
       WHEN k NOT IN (SELECT o_orderkey FROM orders) THEN 'lineitem' ELSE 'both' END AS found_in,
  COALESCE(n, 0) AS n_lines, total, lines, round(lines, 2) = total AS agrees
FROM (SELECT o_orderkey AS k FROM orders UNION SELECT l_orderkey FROM lineitem)
LEFT JOIN (SELECT o_orderkey, CAST(o_totalprice AS DECIMAL(18,2)) AS total FROM orders) ON o_orderkey = k
LEFT JOIN (
  SELECT l_orderkey, count(*) AS n,
    sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))) * (1 + CAST(l_tax AS DECIMAL(4,2)))) AS lines
  FROM lineitem GROUP BY l_orderkey) ON l_orderkey = k"""

BUCKETED_JOIN_SQL = """
SELECT o_orderkey, l_linenumber, l_quantity,
  CAST(date_diff('day', CAST(o_orderdate AS DATE), CAST(l_shipdate AS DATE)) AS INT) AS days_to_ship
FROM orders JOIN lineitem ON o_orderkey = l_orderkey
"""

AGGREGATE_FUNCTION_SQL = """
SELECT l_suppkey, COUNT(*) AS n_lines,
  SUM(l_discount * l_extendedprice) / NULLIF(SUM(CASE WHEN l_discount IS NOT NULL THEN l_extendedprice END), 0) AS avg_discount
FROM lineitem GROUP BY l_suppkey
"""

# Follows each project's notices from one to the first error half an hour later.
ERROR_NOTICES_SQL = """
WITH RECURSIVE e AS (
  SELECT l.*, r.project,
    row_number() OVER (PARTITION BY r.project ORDER BY l.ts, l.run_id, l.seq) AS rn,
    COUNT(*) OVER (PARTITION BY r.project) AS n
  FROM (SELECT DISTINCT run_id, seq, ts FROM run_log_lines WHERE level = 'ERROR' AND ts IS NOT NULL) l
  LEFT JOIN (SELECT DISTINCT run_id, project FROM job_runs) r USING (run_id)
),
following AS (
  SELECT a.project, a.rn, MIN(b.rn) AS next
  FROM e a JOIN e b ON a.project IS NOT DISTINCT FROM b.project AND b.ts >= a.ts + INTERVAL 30 MINUTE
  GROUP BY a.project, a.rn
),
notices AS (
  SELECT DISTINCT project, CAST(1 AS BIGINT) AS rn FROM e
  UNION ALL
  SELECT f.project, f.next FROM notices n JOIN following f ON n.project IS NOT DISTINCT FROM f.project AND n.rn = f.rn
)
SELECT e.run_id, e.seq, e.ts, e.project, COALESCE(f.next, e.n + 1) - e.rn - 1 AS n_held_back
FROM notices n
JOIN e ON n.project IS NOT DISTINCT FROM e.project AND n.rn = e.rn
LEFT JOIN following f ON f.project IS NOT DISTINCT FROM e.project AND f.rn = e.rn
"""

NATION_MONTH_ORDERS_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(o_orderdate)), date_trunc('month', MAX(o_orderdate)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM orders
)
SELECT n_nationkey, n_name, month, COUNT(o_orderkey) AS n_orders, COALESCE(SUM(CAST(o_totalprice AS DECIMAL(18, 2))), 0) AS total
FROM nation CROSS JOIN months
LEFT JOIN (orders JOIN customer ON o_custkey = c_custkey) ON c_nationkey = n_nationkey AND date_trunc('month', o_orderdate) = month
GROUP BY ALL
"""

CUSTOMER_SEGMENTS_SQL = """
WITH c AS (
  SELECT o_custkey, MAX(o_orderdate) AS last_order, COUNT(*) AS n_orders, SUM(CAST(o_totalprice AS DECIMAL(18, 2))) AS total
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY o_custkey
)
SELECT *,
  NTILE(5) OVER (ORDER BY last_order DESC, o_custkey) AS recency,
  NTILE(5) OVER (ORDER BY n_orders DESC, o_custkey) AS frequency,
  NTILE(5) OVER (ORDER BY total DESC NULLS LAST, o_custkey) AS spending
FROM c
"""
