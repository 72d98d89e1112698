"""Groups of log lines that are written out once event time has closed them.

Lines are reduced to parts that can be merged in any grouping: a run's lines within a
short span of time, of which sequence numbers are kept as bits. Copies of a line set the
same bit, so they count once without a list of all lines seen. Parts that can still
change are handed from one micro-batch to the next in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.session import path_exists

#: Sequence numbers that share a part.
SEQS = 64
#: Columns that tell parts of one run and span apart. A line without a number is known by its time.
SEQ_KEYS = ["seqs", "unnumbered"]


def seq_keys(time: Column) -> list[Column]:
    """``SEQ_KEYS`` of a line."""
    return [F.floor(F.col("seq") / SEQS).alias("seqs"), F.when(F.col("seq").isNull(), time).alias("unnumbered")]


def seq_bit() -> Column:
    """The line's bit within its part."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.coalesce(F.pmod("seq", F.lit(SEQS)), F.lit(0)).cast("int"))


def with_spells(parts: DataFrame, gap_us: int) -> DataFrame:
    """Add ``spell``, the start of the run's activity that a part belongs to, and ``until``, the last moment at which a line would prolong it.

    Parts hold the times ``first`` and ``last`` of lines that are at most ``gap_us`` apart.
    """
    ordered = Window.partitionBy("run_id").orderBy("first")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("_starts", F.when(before >= F.col("first") - gap_us, 0).otherwise(1))
    numbered = starts.withColumn("_spell", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    spell = Window.partitionBy("run_id", "_spell")
    numbered = numbered.withColumn("spell", F.min("first").over(spell)).withColumn("until", F.max("last").over(spell) + gap_us)
    return numbered.drop("_starts", "_spell")


def append_rows(rows: DataFrame, path: str, keys: Sequence[str], again: bool) -> None:
    """Append ``rows``; if this is done ``again``, only those whose keys are not stored yet."""
    if again and path_exists(rows.sparkSession, path):
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
        rows = rows.join(stored.select(*keys), list(keys), "left_anti")
    rows.write.mode("append").parquet(path)


def for_each_closed(
    parts: DataFrame,
    keys: Sequence[str],
    merged: Sequence[Column],
    ends: Callable[[DataFrame], DataFrame],
    delay_us: int,
    checkpoint: str,
    use: Callable[[DataFrame, int, bool], None],
) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that merges parts and hands closed ones to ``use``.

    ``parts`` have a time ``last`` in microseconds. Those with equal ``keys`` are merged by
    the aggregates ``merged``; ``ends`` adds ``until``. A part is closed once the newest
    ``last`` of all is more than ``delay_us`` after its ``until``. Parts that come later
    than that delay are left out, as what they belong to may be closed. ``use`` also gets
    the number of the micro-batch, and whether it was tried before.
    """
    spark, columns = parts.sparkSession, parts.columns

    def folder(batch_id: int) -> str:
        return f"{checkpoint}/parts/{batch_id}"

    def stored(batch_id: int) -> tuple[DataFrame, int | None]:
        rows = spark.read.parquet(folder(batch_id))
        newest = rows.agg(F.max("last")).first()[0]
        return rows, None if newest is None else newest - delay_us

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            known, closed_before = stored(batch_id - 1)
            if closed_before is not None:
                batch = batch.where(F.col("last") >= closed_before)
                batch = batch.unionByName(known.where(F.col("until") >= closed_before).select(columns))
        again = path_exists(spark, folder(batch_id))
        ends(batch.groupBy(*keys).agg(*merged)).write.mode("overwrite").parquet(folder(batch_id))
        rows, closed_before = stored(batch_id)
        use(rows.where(F.col("until") < F.lit(closed_before).cast("long")), batch_id, again)

    return store
