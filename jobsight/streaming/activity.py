"""Run states over an endless log, with idle runs kept apart from live ones.

Each micro-batch stores what it tells of its runs as parts that can be merged in
any order. From time to time the parts are merged, and those of runs without a
recent line move to a table of idle runs. So a batch never reads what is stored,
the live table holds recent runs only, and a line that comes late, however late,
adds another part to its run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsight.functions import launcher as L
from jobsight.operators import runs as R
from jobsight.session import MICROS_PER_HOUR, reliable_checkpoint
from jobsight.sources.keyed_table import BATCH, KeyedTable
from jobsight.streaming.logs import COMPACT_EVERY, start_query

#: Late events have a row of their own, so that copies of them count once.
KEYS = ["run_id", "late_seq"]


def _tables(spark: SparkSession, path: str) -> tuple[KeyedTable, KeyedTable]:
    return KeyedTable(spark, f"{path}/live", KEYS), KeyedTable(spark, f"{path}/idle", KEYS)


def activity_parts(lines: DataFrame, lateness_hours: float) -> DataFrame:
    """First id, first ending state and last time of each run's lines, and which launcher events came late."""
    line, launched = F.col("line"), L.is_launcher_line(F.col("line"))
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    read = {"kind": L.launcher_kind(line), "state": L.launcher_state(line), "app_id": L.launcher_app_id(line)}
    rows = lines.where(F.col("run_id").isNotNull()).select(
        "run_id",
        F.when(launched & (delay > lateness_hours * MICROS_PER_HOUR), F.col("seq")).alias("late_seq"),
        "seq",
        "ts",
        launched.alias("launched"),
        *(F.when(launched, value).alias(name) for name, value in read.items()),
    )
    return rows.groupBy(KEYS).agg(*R.state_parts(), F.max("launched").alias("launched"), F.max("ts").alias("last_ts"))


def track_run_activity(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    gap_hours: float = 24,
    lateness_hours: float = 2,
    available_now: bool = True,
    retire_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep run states for :func:`run_activity` under ``path``.

    Every ``retire_every`` micro-batches, runs whose last line is more than
    ``gap_hours`` older than the newest one leave the live table.
    """
    live, idle = _tables(lines.sparkSession, path)

    def store(batch: DataFrame, batch_id: int) -> None:
        live.write(activity_parts(batch, lateness_hours), batch_id)
        if batch_id % retire_every == retire_every - 1:
            parts = live.uncompacted().groupBy(KEYS).agg(*R.merged_parts(), F.max("launched").alias("launched"), F.max("last_ts").alias("last_ts"))
            parts = reliable_checkpoint(parts)
            newest = parts.agg(F.max(F.unix_micros("last_ts"))).first()[0] or 0
            recent = F.coalesce(F.unix_micros("last_ts") >= newest - gap_hours * MICROS_PER_HOUR, F.lit(False))
            # Parts that stand in both tables after a failure between these steps do no harm.
            idle.write(parts.where(~recent), batch_id)
            live.write_base(parts.where(recent))

    return start_query(lines.writeStream.foreachBatch(store), checkpoint, available_now)


def run_activity(spark: SparkSession, path: str, gap_hours: float = 24) -> DataFrame:
    """Each launched run's state, from its live and idle parts.

    Returns run_id, app_id, terminal_state, last_ts (the time of its last line),
    idle (whether that is more than ``gap_hours`` before the newest line of all;
    null without a time) and late_events (launcher events that came late).
    """
    live, idle = _tables(spark, path)
    parts = live.batches().drop(BATCH)
    if idle.exists():
        parts = parts.unionByName(idle.batches().drop(BATCH))
    newest = parts.agg(F.max(F.unix_micros("last_ts"))).first()[0]
    runs = parts.groupBy("run_id").agg(
        *R.merged_parts(), F.max("launched").alias("launched"), F.max("last_ts").alias("last_ts"), F.count_distinct("late_seq").alias("late_events")
    )
    return runs.where("launched").select(
        "run_id",
        F.col("first_id.app_id").alias("app_id"),
        F.col("end.state").alias("terminal_state"),
        "last_ts",
        (F.lit(newest).cast("long") - F.unix_micros("last_ts") > gap_hours * MICROS_PER_HOUR).alias("idle"),
        "late_events",
    )
