"""Previous-row lookups over long ordered groups without one-task windows.

``lag`` over ``Window.partitionBy(key)`` sends a whole group to a single
task, which fails when one key holds a large share of the data. Here the
order column is cut into fixed time buckets: rows are ordered within
``(key, bucket)``, and the first row of each bucket takes the last value
of the previous non-empty bucket from a per-bucket summary. Exchanges are
keyed by ``(key, bucket)``; only the summary (one row per key and bucket)
is windowed per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from jobsight.session import reliable_checkpoint

DAY_US = 86_400 * 1_000_000


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_col: str,
    value_col: str,
    out_col: str,
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row within ``keys``.

    Rows are ordered by ``(time_col, tie_col)``; ``time_col`` must be a
    timestamp or a whole number, never null, and ``(keys, time_col, tie_col)``
    unique. ``bucket_us`` is in microseconds or in units of the number. The
    first row of a group gets null.
    """
    keys = list(keys)
    us = F.unix_micros(time_col) if isinstance(df.schema[time_col].dataType, TimestampType) else F.col(time_col).cast("long")
    staged = df.withColumn("_bucket", F.floor(us / bucket_us)).withColumn("_order", F.struct(us.alias("us"), F.col(tie_col)))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("_order")
    staged = staged.withColumn("_prev", F.lag(value_col).over(in_bucket)).withColumn(
        "_first", F.row_number().over(in_bucket) == 1
    )
    summary = staged.groupBy(*keys, "_bucket").agg(F.max_by(value_col, "_order").alias("_last"))
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.withColumn("_carry", F.lag("_last").over(by_key)).drop("_last")
    s = summary.select(*[F.col(k).alias("_s_" + k) for k in keys], F.col("_bucket").alias("_s_bucket"), "_carry")
    cond = [staged["_bucket"] == s["_s_bucket"]] + [staged[k].eqNullSafe(s["_s_" + k]) for k in keys]
    joined = staged.join(s, cond).drop(*["_s_" + k for k in keys], "_s_bucket")
    return joined.withColumn(out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))).drop(
        "_bucket", "_order", "_prev", "_first", "_carry"
    )


def with_position(df: DataFrame, order: Sequence[Column], out_col: str) -> DataFrame:
    """Add ``out_col``: each row's position from 1 in the order of the whole table.

    Rows are dealt out by ranges of ``order``, which must leave no ties, and
    numbered within their range; only the ranges' sizes are added up in one place.
    The number of ranges is that of shuffle partitions.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range limits come from a sample, so which range a row is in must be written down.
    dealt = reliable_checkpoint(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    before = dealt.groupBy("_range").count().select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn(out_col, place).join(F.broadcast(before), "_range").withColumn(out_col, F.col(out_col) + F.col("_before")).drop("_range", "_before")
