"""Merging new data into existing tables without rewriting them.

* Verdicts: new log lines change only the runs they mention. The stored
  verdict table keeps each run's state parts (first id and first ending
  state with their ``seq``), so merging needs the new lines and the
  touched rows only -- never the run's whole log.
* Reports: a fetch replaces an application's row only when it is newer
  under the current-report order; the merge is a ``max`` and therefore
  idempotent and order-independent.
* Log lines: a batch is appended minus the ``(run_id, seq)`` already
  stored, so re-delivered lines are stored once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.reports import REPORT_SCHEMA, is_json_object, typed_report_columns
from jobsight.operators import runs as R
from jobsight.operators.reports import latest_fetches
from jobsight.session import path_exists, utc_date
from jobsight.sources.keyed_table import KeyedTable


def merged_states(table: KeyedTable, new_parts: DataFrame, batch_id: int) -> DataFrame:
    """Run states from new state parts and those that ``table`` has of the same runs."""
    if table.exists():
        stored = table.current(before=batch_id)
        if "first_id" in stored.columns:
            touched = stored.select("run_id", "first_id", "end").join(new_parts.select("run_id"), "run_id", "left_semi")
            new_parts = R.merge_state_parts(touched.unionByName(new_parts))
    return R.states_of(new_parts)


def upsert_verdicts(table: KeyedTable, new_lines: DataFrame, raw_reports: DataFrame, batch_id: int) -> None:
    """Merge new log lines into a verdict table written by ``verdict_state``.

    Runs the lines touch are re-judged from their stored parts combined
    with the new events; other runs are untouched. Writing the same
    ``batch_id`` twice, or merging the same lines again, leaves the
    current table unchanged.
    """
    states = merged_states(table, R.run_state_parts(R.launcher_rows(new_lines)), batch_id)
    table.write(R.judge_runs(states, raw_reports, keep_parts=True), batch_id)


def judge_again(table: KeyedTable, new_fetches: DataFrame, raw_reports: DataFrame, batch_id: int) -> None:
    """Judge the stored runs again whose applications have new report fetches.

    Reports usually come after a run's last log line. ``raw_reports`` holds
    all fetches, the new ones included.
    """
    apps = new_fetches.select("app_id").distinct()
    touched = table.current(before=batch_id).join(apps, "app_id", "left_semi")
    reports = raw_reports.join(apps, "app_id", "left_semi")
    table.write(R.judge_runs(touched.drop("final_status", "verdict"), reports, keep_parts=True), batch_id)


# Current-report order: later fetch, then readable JSON, then greater body.
REPORT_ORDER = ("fetched_at", "readable", "body")


def report_rows(raw: DataFrame) -> DataFrame:
    """Current report per application among ``raw``, with its ordering columns."""
    latest = latest_fetches(raw)
    return latest.select(
        "app_id",
        "fetched_at",
        (~F.col("malformed")).alias("readable"),
        "body",
        *typed_report_columns(F.col("report")),
        "malformed",
    )


def merge_reports(table: KeyedTable, new_fetches: DataFrame, batch_id: int) -> None:
    """Merge a batch of fetches into the report table (newest fetch wins)."""
    table.write(report_rows(new_fetches), batch_id)


def current_reports(table: KeyedTable) -> DataFrame:
    """The report table's current rows under the current-report order."""
    return table.current([F.col(c) for c in REPORT_ORDER])


def status_rows(fetches: DataFrame) -> DataFrame:
    """Fetches with what orders them and the status that their body tells."""
    status = F.when(F.col("readable"), F.from_json("body", REPORT_SCHEMA)["finalAppStatus"]).alias("final_status")
    return fetches.select("app_id", "fetched_at", is_json_object(F.col("body")).alias("readable"), "body").select("*", status)


def current_statuses(rows: DataFrame, *further: Column) -> DataFrame:
    """``app_id, fetched_at, final_status, agreed`` of each application's current report among :func:`status_rows`.

    Bodies stay unread. ``agreed`` is false where the last fetches tell different
    statuses at the same instant; :func:`settle_ties` finds the right one.
    ``further`` are aggregates to add.
    """
    last = F.max(F.struct("fetched_at", "readable", "final_status"))
    # The same fetches come first in the opposite order, but with their least status.
    least = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), (~F.col("readable")).alias("unreadable"), "final_status"))
    agreed = last["final_status"].eqNullSafe(least["final_status"]).alias("agreed")
    known = rows.groupBy("app_id").agg(last.alias("last"), agreed, *further)
    return known.select("app_id", "last.fetched_at", "last.final_status", *known.columns[2:])


def settle_ties(statuses: DataFrame, rows: DataFrame) -> DataFrame:
    """``statuses`` with the one of the greatest body among ``rows`` where they are not ``agreed``."""
    tied = statuses.where(~F.col("agreed"))
    greatest = F.max(F.struct(*REPORT_ORDER, "final_status"))["final_status"].alias("final_status")
    decided = rows.join(tied.select("app_id"), "app_id", "left_semi").groupBy("app_id").agg(greatest)
    return statuses.where("agreed").unionByName(tied.drop("final_status").join(decided, "app_id"))


def append_new_lines(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append the lines of ``batch`` not yet stored at ``path``.

    Copies inside the batch collapse to one line with the earliest
    ``received_at``; lines already stored (by ``(run_id, seq)``) are
    skipped, so re-running a batch appends nothing. The table is
    partitioned by the UTC day of ``ts``, which copies share, so only the
    batch's own days are read; lines without a time have a partition too.
    """
    fresh = batch.groupBy("run_id", "seq").agg(
        F.min_by(F.struct("ts", "level", "line"), "received_at").alias("l"),
        F.min("received_at").alias("received_at"),
    ).select("run_id", "seq", "l.ts", "l.level", "l.line", "received_at", utc_date(F.col("l.ts")).alias("day"))
    if path_exists(spark, path):
        days = batch.select(utc_date(F.col("ts")).alias("day")).distinct()
        stored = lines_of_days(spark, path, [r.day for r in days.collect()])
        fresh = fresh.join(stored.select("run_id", "seq"), ["run_id", "seq"], "left_anti")
    fresh.write.mode("append").partitionBy("day").parquet(path)


def lines_of_days(spark: SparkSession, path: str, days: list[dt.date | None]) -> DataFrame:
    """The stored lines of these UTC days; None stands for lines without a time."""
    wanted = F.col("day").isin([d for d in days if d is not None])
    return spark.read.parquet(path).where(wanted | F.col("day").isNull() if None in days else wanted)
