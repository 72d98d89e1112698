"""Structured Streaming jobs over arriving log lines and report fetches.

Sources are folders that a shipper keeps adding Parquet files to; each
job keeps its progress (and any operator state) in its own checkpoint
folder, so it can be stopped and restarted without loss or double
counting. Jobs that maintain a table upsert through
:class:`~jobsight.sources.keyed_table.KeyedTable` inside ``foreachBatch``,
writing each micro-batch as one idempotent batch folder; alerts
use the file sink, which is exactly-once with its checkpoint.

Event-time jobs (hourly counts, sessions) hand on only what can still
change (:mod:`~jobsight.streaming.closing`). Rows
with a null ``run_id`` are heartbeats: they carry only a time, advance
event time so quiet periods still close windows, and are never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsight.functions import launcher as L
from jobsight.functions.reports import is_json_object, parse_report, typed_report_columns
from jobsight.operators import runs as R
from jobsight.operators.logs import SESSION_GAP_MINUTES
from jobsight.operators.merges import REPORT_ORDER, current_statuses, merged_states, settle_ties, status_rows
from jobsight.session import MICROS_PER_HOUR, MICROS_PER_SECOND, reliable_checkpoint
from jobsight.sources.keyed_table import BATCH, KeyedTable
from jobsight.sources.tables import APP_REPORTS_RAW_SCHEMA, RUN_LOG_LINES_SCHEMA
from jobsight.streaming import closing as C

# Lines written more than this long before they arrive are too late to count.
MAX_DELAY_US = 2 * MICROS_PER_HOUR
# How far event time must have moved on before a group is closed: the lateness
# bound plus slack for files that arrive out of order.
CLOSING_DELAY_US = 3 * MICROS_PER_HOUR


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``DataFrame`` of log lines from Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(RUN_LOG_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def report_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``DataFrame`` of report fetches from Parquet files."""
    reader = spark.readStream.schema(APP_REPORTS_RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def start_query(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _launcher_events_stream(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("run_id").isNotNull() & L.is_launcher_line(F.col("line"))).select(
        "run_id",
        "seq",
        L.launcher_kind(F.col("line")).alias("kind"),
        L.launcher_state(F.col("line")).alias("state"),
        L.launcher_app_id(F.col("line")).alias("app_id"),
    )


#: Micro-batches after which a stored table is compacted.
COMPACT_EVERY = 50


def track_run_states(
    lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``run_id, app_id, terminal_state`` current in a keyed table.

    A micro-batch's events are reduced to ``min`` over ``(seq, value)``
    structs and merged with the stored ones of the same runs, so
    re-delivered lines and any arrival order, however late, leave the
    result unchanged. The query itself keeps no state.
    """
    table = KeyedTable(lines.sparkSession, table_path, ["run_id"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(merged_states(table, R.run_state_parts(batch), batch_id), batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            table.compact()

    return start_query(_launcher_events_stream(lines).writeStream.foreachBatch(upsert), checkpoint, available_now)


def track_verdicts(
    lines: DataFrame, raw_reports: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep default-rule verdicts current as lines arrive.

    Run states are kept as in :func:`track_run_states`; each micro-batch
    judges the runs it changed against the stored reports and upserts
    them. Where reports keep coming, use :func:`track_verdicts_and_reports`.
    """
    table = KeyedTable(lines.sparkSession, table_path, ["run_id"])
    # The reports are fixed for the life of the query: reduce them to one
    # status per application once and keep that in the checkpoint folder,
    # instead of re-reading and re-parsing every fetch in each micro-batch.
    statuses = reliable_checkpoint(R.report_statuses(raw_reports))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        states = merged_states(table, R.run_state_parts(batch), batch_id)
        table.write(R.judge_states(states, statuses, keep_parts=True), batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            table.compact()

    return start_query(_launcher_events_stream(lines).writeStream.foreachBatch(upsert), checkpoint, available_now)


def track_verdicts_and_reports(
    lines: DataFrame, fetches: DataFrame, table_path: str, reports_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep default-rule verdicts current while log lines and report fetches both arrive.

    One query reads both streams. Each micro-batch stores its fetches at
    ``reports_path`` and judges again the runs with new lines or a new report,
    so the order of arrival does not matter. ``report_fetched_at`` tells which
    fetch a verdict rests on; an unreadable one counts as a report without a
    status. A report's status is read from its body once, when it arrives.
    """
    verdicts, reports = KeyedTable(lines.sparkSession, table_path, ["run_id"]), KeyedTable(lines.sparkSession, reports_path, ["app_id"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        reports.write(status_rows(batch.where(F.col("fetched_at").isNotNull())), batch_id)
        parts = R.run_state_parts(batch.where(F.col("run_id").isNotNull())).withColumn("new_lines", F.lit(True))
        if batch_id:
            stored = verdicts.batches(before=batch_id).select("run_id", "first_id", "end", F.lit(False).alias("new_lines"))
            parts = parts.unionByName(stored).groupBy("run_id").agg(*R.merged_parts(), F.max("new_lines").alias("new_lines"))
        fetched = reports.batches(before=batch_id + 1)
        known = current_statuses(fetched, (F.max(BATCH) == batch_id).alias("new_report")).persist()
        # Bodies are long and seldom needed, so they are read only if there are ties.
        statuses = settle_ties(known, fetched) if known.where(~F.col("agreed")).count() else known
        statuses = statuses.withColumnRenamed("fetched_at", "report_fetched_at").drop("agreed")
        judged = R.judge_states(R.states_of(parts), statuses, keep_parts=True)
        verdicts.write(judged.where(F.col("new_lines") | F.col("new_report")).drop("new_lines", "new_report"), batch_id)
        known.unpersist()
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            verdicts.compact()
            reports.compact([F.col(c) for c in REPORT_ORDER])

    evidence = _launcher_events_stream(lines).unionByName(fetches.select("app_id", "fetched_at", "body"), allowMissingColumns=True)
    return start_query(evidence.writeStream.foreachBatch(upsert), checkpoint, available_now)


def error_alerts(
    lines: DataFrame, job_runs: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one alert per distinct ERROR line, whatever is re-delivered.

    De-duplication state holds the ``(run_id, seq)`` keys of ERROR lines
    seen so far (a small share of all lines); the project comes from a
    stream-static join with the runs table. Repeated rows of that table repeat
    a line like a second delivery does, so the same step removes both.
    """
    errors = lines.where(F.col("run_id").isNotNull() & (F.col("level") == "ERROR")).select(
        "run_id", "seq", "ts", F.split(F.col("line"), "\n", 2).getItem(0).alias("first_line")
    )
    alerts = errors.join(job_runs.select("run_id", "project"), "run_id", "left").dropDuplicates(["run_id", "seq"])
    alerts = alerts.select("run_id", "seq", "ts", "project", "first_line")
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return start_query(writer, checkpoint, available_now)


def _timely(lines: DataFrame) -> DataFrame:
    """Lines (and heartbeats) with a time, without too-late lines."""
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    return lines.where(F.col("ts").isNotNull() & (F.col("run_id").isNull() | (delay <= MAX_DELAY_US)))


def hourly_line_counts(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append per-hour line, run and error counts once each hour is closed.

    Lines are kept as bits of their hour and run until then, so copies count once.
    """
    ts = F.unix_micros("ts")
    parts = _timely(lines).select(
        F.floor(ts / MICROS_PER_HOUR).alias("hour"),
        "run_id",
        *C.seq_keys(ts),
        ts.alias("last"),
        C.seq_bit().alias("lines"),
        F.when(F.col("level") == "ERROR", C.seq_bit()).otherwise(0).alias("errors"),
    )
    merged = [F.max("last").alias("last"), F.bit_or("lines").alias("lines"), F.bit_or("errors").alias("errors")]

    def counted(closed: DataFrame, batch_id: int, again: bool) -> None:
        runs = closed.where(F.col("run_id").isNotNull()).groupBy("hour", "run_id")
        runs = runs.agg(F.sum(F.bit_count("lines")).alias("n"), F.sum(F.bit_count("errors")).alias("e"))
        hours = runs.groupBy("hour").agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_runs"), F.sum("e").alias("n_errors"))
        rows = hours.select(F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("window_start"), "n_lines", "n_runs", "n_errors")
        C.append_rows(rows, out_path, ["window_start"], again)

    hour_end = lambda rows: rows.withColumn("until", (F.col("hour") + 1) * MICROS_PER_HOUR)
    store = C.for_each_closed(parts, ["hour", "run_id", *C.SEQ_KEYS], merged, hour_end, CLOSING_DELAY_US, checkpoint, counted)
    return start_query(parts.writeStream.foreachBatch(store), checkpoint, available_now)


def run_sessions(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each run's activity session once event time has closed it.

    A session grows while lines come at most ``gap_minutes`` apart. Lines are
    merged before they are shuffled by run, so a run that writes a large share
    of the log sends a row for many of them to its task.
    """
    ts, gap_us = F.unix_micros("ts"), gap_minutes * 60 * MICROS_PER_SECOND
    # Lines of one such span are never further apart than the gap.
    parts = _timely(lines).select(
        "run_id", F.floor(ts / gap_us).alias("span"), *C.seq_keys(ts), ts.alias("first"), ts.alias("last"), C.seq_bit().alias("lines")
    )
    merged = [F.min("first").alias("first"), F.max("last").alias("last"), F.bit_or("lines").alias("lines")]

    def ended(closed: DataFrame, batch_id: int, again: bool) -> None:
        sessions = closed.where(F.col("run_id").isNotNull()).groupBy("run_id", F.timestamp_micros("spell").alias("session_start"))
        sessions = sessions.agg(F.timestamp_micros(F.max("last")).alias("session_end"), F.sum(F.bit_count("lines")).alias("n_lines"))
        C.append_rows(sessions, out_path, ["run_id", "session_start"], again)

    spells = lambda rows: C.with_spells(rows, gap_us)
    store = C.for_each_closed(parts, ["run_id", "span", *C.SEQ_KEYS], merged, spells, CLOSING_DELAY_US, checkpoint, ended)
    return start_query(parts.writeStream.foreachBatch(store), checkpoint, available_now)


def track_latest_reports(
    fetches: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the current report per application in a keyed table.

    The state per application is the greatest ``(fetched_at, readable,
    body)`` seen, so an older fetch arriving late never replaces a newer
    one; only the winning body is parsed, when it is upserted.
    """
    best = fetches.groupBy("app_id").agg(
        F.max(F.struct("fetched_at", is_json_object(F.col("body")).alias("readable"), "body")).alias("fetch")
    )
    table = KeyedTable(fetches.sparkSession, table_path, ["app_id"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_report(F.col("fetch.body"))
        rows = batch.select(
            "app_id",
            F.col("fetch.fetched_at").alias("fetched_at"),
            *typed_report_columns(parsed)[:3],
            (~F.col("fetch.readable")).alias("malformed"),
        )
        table.write(rows, batch_id)

    writer = best.writeStream.outputMode("update").foreachBatch(upsert)
    return start_query(writer, checkpoint, available_now)
