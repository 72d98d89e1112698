"""HiveQL acceptance jobs, each run through :func:`run_sql`.

Every job is a ``.sql`` file in ``hql/`` beside this module, written the
way a warehouse user writes it. Running them through the SQL-job runner
checks that the HiveQL constructs users rely on -- predicates, sinks,
joins, aggregation, windows, set operations, scalar and table functions,
subqueries and clustered writes -- behave as expected under job defaults.
Jobs that write take a ``location`` folder and return the written data
read back.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.registered import register_functions
from jobsight.operators.ordered import with_position
from jobsight.operators.quantiles import exact_percentiles
from jobsight.plans.sqljob import run_sql
from jobsight.session import fresh_path
from jobsight.sources.tables import register_views


def hql_text(name: str) -> str:
    """Text of the packaged HiveQL job ``name`` (without ``.sql``)."""
    return resources.files("jobsight.plans").joinpath("hql", f"{name}.sql").read_text(encoding="utf-8")


def _run(spark: SparkSession, base_dir: str, name: str, tables, variables=None, settings=None) -> DataFrame:
    register_views(spark, base_dir, tables)
    return run_sql(spark, script_text=hql_text(name), variables=variables, settings=settings)


def hql_scan_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders passing LIKE/RLIKE/BETWEEN/IN/null-safe filters, banded by price."""
    return _run(spark, base_dir, "scan_filter", ("orders",))


def hql_table_write(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """CTAS, INSERT INTO, dynamic partition overwrite and multi-insert, read back."""
    location = location or fresh_path(spark, "hql_table_write")
    return _run(spark, base_dir, "table_write", ("orders",), {"location": location})


def hql_table_formats(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Events loaded into an ORC table and a delimited text table, both read back."""
    location = location or fresh_path(spark, "hql_table_formats")
    return _run(spark, base_dir, "table_formats", ("events",), {"location": location})


def order_line_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and line items without a partner, and orders whose total differs from their lines'."""
    return _run(spark, base_dir, "order_line_reconciliation", ("orders", "lineitem"))


def staged_orders_load(
    spark: SparkSession, base_dir: str, location: str | None = None, min_total: float = 100000
) -> DataFrame:
    """Staged load of orders by status, then overwrite of partition F only."""
    location = location or fresh_path(spark, "order_stage")
    variables = {"location": location, "min_total": str(min_total), "partitions": spark.conf.get("spark.sql.shuffle.partitions")}
    return _run(spark, base_dir, "staged_orders_load", ("orders",), variables)


def hql_joins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with nation, order count and F/P flags; nations without customers."""
    return _run(spark, base_dir, "joins", ("customer", "orders", "nation"))


def hql_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts, distinct orders and exact sums per return flag and status."""
    return _run(spark, base_dir, "aggregates", ("lineitem",))


def hql_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """row_number, rank, ntile, lag and lead over each customer's orders."""
    return _run(spark, base_dir, "windows", ("orders",))


def hql_range_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing seven-day sum (RANGE) and three-order average (ROWS)."""
    return _run(spark, base_dir, "range_window", ("orders",))


def hql_sort_limit(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest orders with a total order on ties."""
    return _run(spark, base_dir, "sort_limit", ("orders",), {"k": str(int(k))})


def hql_set_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """UNION ALL, UNION, INTERSECT and EXCEPT over customer keys."""
    return _run(spark, base_dir, "set_ops", ("orders", "customer"))


def hql_scalars(spark: SparkSession, base_dir: str) -> DataFrame:
    """String, date, math, array, map and JSON functions on events."""
    return _run(spark, base_dir, "scalars", ("events",))


def hql_udfs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A SQL-defined function with LATERAL VIEW json_tuple and explode."""
    return _run(spark, base_dir, "udfs", ("events",))


def hql_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """CUBE over order status and priority with grouping ids."""
    return _run(spark, base_dir, "grouping_sets", ("orders",))


def hql_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of order totals per status.

    The SQL job selects the values; the percentiles are computed by
    :func:`exact_percentiles`, which ranks values across range partitions
    instead of holding a whole status group in one task as the SQL
    ``percentile`` aggregate would.
    """
    values = _run(spark, base_dir, "percentile_input", ("orders",))
    return exact_percentiles(values, ["o_orderstatus"], "o_totalprice", {"p50": 0.5, "p90": 0.9})


def hql_exists_subqueries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers filtered by EXISTS / NOT IN with scalar subquery columns."""
    return _run(spark, base_dir, "exists_subqueries", ("customer", "orders"))


def hql_distribute_sort(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Lineitem written DISTRIBUTE BY key, SORT BY key and line, read back."""
    location = location or fresh_path(spark, "hql_distribute_sort")
    _run(spark, base_dir, "distribute_sort", ("lineitem",), {"location": location})
    return spark.read.parquet(location)


def lenient_sql_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Division by zero and bad casts give NULL under job defaults."""
    return _run(spark, base_dir, "lenient_defaults", ("orders",))


def hql_bucketed_join(spark: SparkSession, base_dir: str, location: str | None = None, buckets: int = 16) -> DataFrame:
    """Orders and line items stored in buckets by order key, joined without a shuffle."""
    location = location or fresh_path(spark, "hql_bucketed_join")
    return _run(spark, base_dir, "bucketed_join", ("orders", "lineitem"), {"location": location, "buckets": str(buckets)})


def hql_aggregate_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average discount per supplier, weighted by price, by the registered aggregate ``wmean``."""
    register_functions(spark)
    return _run(spark, base_dir, "aggregate_function", ("lineitem",))


def error_notice_throttle(spark: SparkSession, base_dir: str, pause_minutes: int = 30) -> DataFrame:
    """At most one error notice per project and half hour, by the registered table function ``throttle``."""
    register_functions(spark)
    return _run(spark, base_dir, "error_notices", ("run_log_lines", "job_runs"), {"pause_minutes": str(int(pause_minutes))})


def nation_month_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per nation and month, with zeros where nothing was ordered."""
    return _run(spark, base_dir, "nation_month_orders", ("nation", "customer", "orders"))


def customer_segments(spark: SparkSession, base_dir: str, grades: int = 5) -> DataFrame:
    """Customers graded into fifths by how recently, how often and for how much they ordered.

    The SQL job adds up each customer's orders. The grades are those of ``NTILE``
    over all customers, which would sort them all in one task; here they come from
    positions that are found range by range.
    """
    customers = _run(spark, base_dir, "customer_totals", ("orders",))
    n = customers.count()
    size, larger = divmod(n, grades)
    for column, grade in (("last_order", "recency"), ("n_orders", "frequency"), ("total", "spending")):
        customers = with_position(customers, [F.col(column).desc_nulls_last(), F.col("o_custkey")], grade)
        # The first groups have one customer more than the others.
        place, in_larger = F.col(grade) - 1, larger * (size + 1)
        group = F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - in_larger) / max(size, 1)))
        customers = customers.withColumn(grade, (group + 1).cast("int"))
    return customers
