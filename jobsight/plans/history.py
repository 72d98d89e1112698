"""Run-history jobs over a folder of tables.

Each function reads the tables it needs from ``base_dir`` (Parquet,
``<base_dir>/<table>.parquet``) and returns a ``DataFrame``. Jobs that
produce a table write it under ``out_path`` -- by default a new folder
under the session's ``spark.checkpoint.dir`` -- and return the table
read back, so the result is what downstream readers will see.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.operators import analytics as A
from jobsight.operators import logs as LG
from jobsight.operators import outcomes as O
from jobsight.operators import reports as RP
from jobsight.operators import runs as R
from jobsight.operators.queue_users import shared_users, summarise_queue_users
from jobsight.operators.report_fields import report_fields
from jobsight.session import fresh_path
from jobsight.sources.keyed_table import KeyedTable
from jobsight.sources.tables import RUN_LOG_LINES_SCHEMA, read_table, table_path


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_log_lines")


def _reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_reports_raw")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "job_runs")


def launcher_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launcher events (kind, state, application id) from the run logs."""
    return R.launcher_events(_lines(spark, base_dir))


def run_app_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's first reported application id and later conflicting reports."""
    return R.run_app_ids(R.launcher_events(_lines(spark, base_dir)))


def app_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose launcher reported more than one application id."""
    return R.app_id_conflicts(R.launcher_events(_lines(spark, base_dir)))


def run_terminal_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's first ending state."""
    return R.run_terminal_states(R.launcher_rows(_lines(spark, base_dir)))


def illegal_event_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose launcher events come in an impossible order, such as a state after the end."""
    return R.illegal_steps(_lines(spark, base_dir))


def run_verdicts_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts where an existing application report decides."""
    return R.run_verdicts(_lines(spark, base_dir), _reports(spark, base_dir), strict=True)


def run_verdict_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Judge every launched run and write the verdict table keyed by run_id."""
    out_path = out_path or fresh_path(spark, "run_verdicts")
    table = KeyedTable(spark, out_path, ["run_id"])
    table.write(R.verdict_state(_lines(spark, base_dir), _reports(spark, base_dir)), 0)
    return table.current().select(*R.VERDICT_COLUMNS)


def run_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ended runs whose application report is not a success, with its text."""
    return R.run_diagnostics(_lines(spark, base_dir), _reports(spark, base_dir))


def finished_but_failed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the launcher saw FINISHED whose report says they did not succeed."""
    return R.finished_but_failed(R.run_verdicts(_lines(spark, base_dir), _reports(spark, base_dir)))


def run_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster job name of each scheduler run."""
    return R.run_labels(_runs(spark, base_dir))


def runs_apps_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs matched to applications whose report name is the run label."""
    return R.runs_apps_by_label(_runs(spark, base_dir), _reports(spark, base_dir))


def app_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current application state of every id the runs reported."""
    return RP.app_status(R.launcher_rows(_lines(spark, base_dir)), _reports(spark, base_dir))


def hive_run_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exit code, applications and success of Hive runs from their logs."""
    return R.hive_run_outcomes(_runs(spark, base_dir), _lines(spark, base_dir))


def report_ingest(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed current-report table, malformed bodies flagged, written and read back."""
    out_path = out_path or fresh_path(spark, "app_reports")
    RP.report_table(_reports(spark, base_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def queue_resource_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications, memory-seconds and failures per queue and start day."""
    return RP.queue_resource_usage(_reports(spark, base_dir))


def approx_distinct_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct applications and users per queue and start day."""
    return RP.approx_distinct_apps(_reports(spark, base_dir))


def project_daily_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict counts per project and submission day."""
    verdicts = R.run_verdicts(_lines(spark, base_dir), _reports(spark, base_dir))
    return A.project_daily_outcomes(verdicts, _runs(spark, base_dir))


def flow_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure share of ended runs per flow under strict verdicts, ranked."""
    verdicts = R.run_verdicts(_lines(spark, base_dir), _reports(spark, base_dir), strict=True)
    return A.flow_failure_rates(verdicts, _runs(spark, base_dir))


def failure_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing runs per project and normalised diagnostics signature."""
    diagnostics = R.run_diagnostics(_lines(spark, base_dir), _reports(spark, base_dir))
    return A.failure_reason_counts(diagnostics, _runs(spark, base_dir))


def retry_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts per job execution and whether a retry recovered it."""
    verdicts = R.run_verdicts(_lines(spark, base_dir), _reports(spark, base_dir))
    return A.retry_recovery(verdicts, _runs(spark, base_dir))


def stuck_runs(spark: SparkSession, base_dir: str, as_of: _dt.datetime = A.DEFAULT_AS_OF) -> DataFrame:
    """Launched, unfinished runs whose log went silent six hours before ``as_of``."""
    return A.stuck_runs(_lines(spark, base_dir), as_of)


def sla_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that took longer than their project's SLA."""
    return A.sla_breaches(_runs(spark, base_dir), read_table(spark, base_dir, "projects"), _lines(spark, base_dir))


def flaky_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs whose runs keep flipping between success and failure."""
    verdicts = R.run_verdicts(_lines(spark, base_dir), _reports(spark, base_dir))
    return A.flaky_jobs(verdicts, _runs(spark, base_dir))


def duration_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs far longer than usual for their job."""
    return A.duration_outliers(_lines(spark, base_dir), _runs(spark, base_dir))


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs started per user and day, and across how many projects."""
    return A.user_activity(_runs(spark, base_dir))


def run_sample_by_project(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible one-percent sample of runs, stratified by project."""
    return A.run_sample(_runs(spark, base_dir), fraction, seed)


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of run duration per project."""
    return A.approx_duration_quantiles(_lines(spark, base_dir), _runs(spark, base_dir))


def orphan_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports that no run's log or label accounts for."""
    return A.orphan_reports(_reports(spark, base_dir), _lines(spark, base_dir), _runs(spark, base_dir))


def run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run first/last line time, duration and line counts by level."""
    return LG.run_durations(_lines(spark, base_dir))


def late_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late log deliveries per day of writing."""
    return LG.late_log_lines(_lines(spark, base_dir))


def log_volume_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per hour and level with the dominant run and its share."""
    return LG.log_volume_by_hour(_lines(spark, base_dir))


def run_log_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run activity sessions split at thirty minutes of silence."""
    return LG.run_log_sessions(_lines(spark, base_dir))


def error_line_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warning and error templates per project."""
    return LG.error_line_signatures(_lines(spark, base_dir), _runs(spark, base_dir))


def frequent_error_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Templates making up at least one percent of a day's WARN/ERROR lines."""
    return LG.frequent_error_templates(_lines(spark, base_dir))


def credential_leak_scan(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Lines that print a password; writes the redacted log table."""
    out_path = out_path or fresh_path(spark, "redacted_log")
    lines = _lines(spark, base_dir)
    LG.write_redacted_log(lines, out_path)
    return LG.credential_leaks(lines)


def run_log_ingest(
    spark: SparkSession, base_dir: str, out_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Load raw log lines with a fixed schema into a day-partitioned table.

    Re-delivered copies are dropped; lines with no time or text go to a
    quarantine table instead. Returns the written table read back.
    """
    out_path = out_path or fresh_path(spark, "run_log")
    quarantine_path = quarantine_path or fresh_path(spark, "run_log_quarantine")
    raw = spark.read.schema(RUN_LOG_LINES_SCHEMA).parquet(table_path(base_dir, "run_log_lines"))
    # Both outputs come from one de-duplicated pass, kept (spilling to disk
    # if needed) until the two writes are done.
    lines = LG.lines_by_day(raw).persist(StorageLevel.MEMORY_AND_DISK)
    usable = F.col("ts").isNotNull() & F.col("line").isNotNull()
    try:
        lines.where(~usable).drop("day").write.mode("overwrite").parquet(quarantine_path)
        lines.where(usable).write.mode("overwrite").partitionBy("day").parquet(out_path)
    finally:
        lines.unpersist()
    schema = T.StructType(list(RUN_LOG_LINES_SCHEMA.fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(out_path)


def queue_wait_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue wait from submission to start per queue and hour (mean, exact p95, max)."""
    return RP.queue_wait_times(_reports(spark, base_dir))


def report_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from a run's end to the first fetch of its report, per project."""
    return A.report_lag(_lines(spark, base_dir), _reports(spark, base_dir), _runs(spark, base_dir))


def report_state_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """State and final-status changes between consecutive fetches of each application."""
    return RP.report_state_changes(_reports(spark, base_dir))


def queue_concurrency_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each queue's daily peaks of running applications and of the memory they hold."""
    return RP.queue_concurrency_peaks(_reports(spark, base_dir))


def run_history_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the table of all runs that reports and dashboards read, and read it back."""
    out_path = out_path or fresh_path(spark, "run_history")
    projects = read_table(spark, base_dir, "projects")
    O.run_history(_runs(spark, base_dir), projects, _lines(spark, base_dir), _reports(spark, base_dir)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def failure_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warnings and errors by how much more often failed runs print them."""
    return O.failure_signals(_lines(spark, base_dir), _reports(spark, base_dir))


def verdict_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each run's verdict changed as log lines and reports arrived."""
    return O.verdict_history(_lines(spark, base_dir), _reports(spark, base_dir))


def report_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that application reports ever carried, with its types and first and last appearance."""
    return report_fields(_reports(spark, base_dir))


def queue_shared_users(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Users that any two queues had in common within a week, estimated from a stored summary per queue and day."""
    out_path = out_path or fresh_path(spark, "queue_users")
    summarise_queue_users(_reports(spark, base_dir)).write.mode("overwrite").parquet(out_path)
    return shared_users(spark.read.parquet(out_path))
