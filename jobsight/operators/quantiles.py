"""Exact percentiles per group without holding a group in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in
one buffer, which fails when one group holds a large share of the data.
Here:

1. values are reduced to a histogram ``(group, value, count)``;
2. the histogram is range-partitioned on ``(group, value)``, so partitions
   are balanced however large a group is;
3. a tiny summary (one row per partition and group) gives each partition
   the number of a group's values that sort before it;
4. inside each partition a running count gives every distinct value its
   first 0-based rank, and the values at ranks ``floor(p(n-1))`` and
   ``ceil(p(n-1))`` are picked and interpolated linearly.

Results equal the usual definition (position ``p * (n - 1)`` in ascending
order, linear interpolation between the closest ranks).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.session import reliable_checkpoint


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    count_col: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Per group: ``count_col`` (non-null values) and one column per fraction."""
    keys = list(group_cols)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).cast("double").alias("_v"))
    hist = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Range bounds are sampled, so partition numbers only agree between the
    # branches below once they are written down.
    ranged = reliable_checkpoint(
        hist.repartitionByRange(parts, *[F.col(k).asc_nulls_first() for k in keys], F.col("_v")).withColumn(
            "_pid", F.spark_partition_id()
        )
    )

    per_part = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_pc"))
    earlier_parts = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_pc").over(earlier_parts), F.lit(0)))
    offsets = offsets.withColumn("_n", F.sum("_pc").over(Window.partitionBy(*keys))).drop("_pc")

    earlier_values = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_before", F.coalesce(F.sum("_c").over(earlier_values), F.lit(0)))
    ranked = _join_null_safe(ranked, offsets, ["_pid", *keys]).withColumn("_start", F.col("_off") + F.col("_before"))

    def covers(rank):
        return (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_c"))

    aggs, wanted = [], []
    for name, p in fractions.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        wanted += [covers(lo), covers(hi)]
        aggs.append(F.max(F.when(covers(lo), F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(covers(hi), F.col("_v"))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_frac"))
    # Only the (at most two per fraction) values at the wanted ranks remain.
    any_wanted = wanted[0]
    for cond in wanted[1:]:
        any_wanted = any_wanted | cond
    picked = ranked.where(any_wanted).groupBy(*keys).agg(F.max("_n").alias(count_col), *aggs)
    out = [
        (F.col(f"_{name}_lo") + F.col(f"_{name}_frac") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))).alias(name)
        for name in fractions
    ]
    return picked.select(*keys, F.col(count_col).cast("long").alias(count_col), *out)
