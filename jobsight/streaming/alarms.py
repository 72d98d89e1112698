"""Alarms for launched runs that fall silent without having ended.

A run's lines form spells of activity: a spell goes on as long as each line comes
within the silence allowed after the one before. Spells can be merged in any
grouping, so lines are merged where they are read, and a run that writes a large
share of the log sends a few rows to its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsight.functions import launcher as L
from jobsight.session import MICROS_PER_HOUR
from jobsight.sources.keyed_table import KeyedTable
from jobsight.streaming import closing as C
from jobsight.streaming.logs import COMPACT_EVERY, start_query

#: When a run was first launched and first ended.
MARKS = ("launched", "ended")


def silent_run_alarms(
    lines: DataFrame, out_path: str, checkpoint: str, silence_hours: int = 6, lateness_hours: int = 2, available_now: bool = True
) -> StreamingQuery:
    """Append ``run_id, silent_since, alarm_at`` when a launched run has been silent for ``silence_hours``.

    Lines without a time, dated after they arrived, or more than ``lateness_hours``
    late do not count. An alarm comes, without any further line of the run, once the
    newest line of all runs is more than both spans younger than the run's last one.
    Micro-batches must follow the order of ``received_at``. Each silence gives one
    alarm, also across restarts. Copies of lines change nothing. Of a launched run,
    two times stay in the checkpoint folder for good.
    """
    silence_us, lateness_us = silence_hours * MICROS_PER_HOUR, lateness_hours * MICROS_PER_HOUR
    ts, launcher = F.unix_micros("ts"), L.is_launcher_line(F.col("line"))
    ended = launcher & (L.launcher_kind(F.col("line")) == "state") & L.is_terminal(L.launcher_state(F.col("line")))
    timely = lines.where(F.col("run_id").isNotNull() & (F.unix_micros("received_at") - ts).between(0, lateness_us))
    # Lines of one such span are never further apart than the silence allowed.
    parts = timely.select(
        "run_id", F.floor(ts / silence_us).alias("span"), ts.alias("first"), ts.alias("last"), F.when(launcher, ts).alias("launched"), F.when(ended, ts).alias("ended")
    )
    first_marks = [F.min(c).alias(c) for c in MARKS]
    marks = KeyedTable(lines.sparkSession, f"{checkpoint}/marks", ["run_id"])

    def alarm(closed: DataFrame, batch_id: int, again: bool) -> None:
        marks.write(closed.where("launched IS NOT NULL").groupBy("run_id").agg(*first_marks), batch_id)
        silent = closed.groupBy("run_id", "spell").agg(F.max("last").alias("silent"))
        known = marks.batches(before=batch_id + 1).groupBy("run_id").agg(*first_marks)
        silent = silent.join(known, "run_id").where("launched <= silent AND (ended IS NULL OR ended > silent)")
        alarms = silent.select("run_id", F.timestamp_micros("silent").alias("silent_since"), F.timestamp_micros(F.col("silent") + silence_us).alias("alarm_at"))
        C.append_rows(alarms, out_path, ["run_id", "silent_since"], again)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            marks.write_base(marks.uncompacted().groupBy("run_id").agg(*first_marks))

    merged = [F.min("first").alias("first"), F.max("last").alias("last"), *first_marks]
    store = C.for_each_closed(parts, ["run_id", "span"], merged, lambda rows: C.with_spells(rows, silence_us), lateness_us, checkpoint, alarm)
    return start_query(parts.writeStream.foreachBatch(store), checkpoint, available_now)
