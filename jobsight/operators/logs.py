"""Log-line analytics: durations, delivery delays, volume, sessions, templates.

Log lines arrive through a shipper that re-delivers some of them; a line is
identified by ``(run_id, seq)`` and copies are identical rows, so every
count starts from :func:`dedup_lines`: a ``distinct`` over just the columns
the job needs, run as a hash aggregation. Its shuffle is keyed on
``(run_id, seq, ...)``, so one run writing a large share of all lines is
still spread evenly; later per-run or per-group reductions combine
map-side on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.launcher import APPLICATION_ID
from jobsight.session import MICROS_PER_HOUR, seconds_between, strip_ws, utc_date, utc_hour

SESSION_GAP_MINUTES = 30


def dedup_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(run_id, seq)``, keeping those and ``columns`` (default all).

    Copies of a line are identical rows, so ``distinct`` over the
    projected columns removes them with a hash aggregation.
    """
    if columns:
        keep = ["run_id", "seq"] + [c for c in columns if c not in ("run_id", "seq")]
        return lines.select(*keep).distinct()
    return lines.distinct()


def lines_by_day(lines: DataFrame) -> DataFrame:
    """De-duplicated lines with their UTC ``day``, ready for a day-partitioned write.

    Rows are range-partitioned on ``(day, run_id, seq)``: each task then
    holds a contiguous slice of one or two days, so ``partitionBy("day")``
    writes a few large files instead of one file per task and day, and a
    hot run's lines are still cut into ranges. The range partitioning also
    satisfies the clustering ``distinct`` needs, so copies are removed
    without a second exchange.
    """
    with_day = lines.withColumn("day", utc_date(F.col("ts")))
    return with_day.repartitionByRange("day", "run_id", "seq").distinct()


def run_durations(lines: DataFrame) -> DataFrame:
    """First and last line time, duration and line counts by level, per run."""
    d = dedup_lines(lines, "ts", "level")
    level = F.col("level")
    return (
        d.groupBy("run_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(level == "INFO").alias("n_info"),
            F.count_if(level == "WARN").alias("n_warn"),
            F.count_if(level == "ERROR").alias("n_error"),
            F.count_if(level.isNull()).alias("n_unlevelled"),
        )
        .select(
            "run_id",
            "first_ts",
            "last_ts",
            seconds_between(F.col("last_ts"), F.col("first_ts")).alias("seconds"),
            "n_lines",
            "n_info",
            "n_warn",
            "n_error",
            "n_unlevelled",
        )
    )


def late_log_lines(lines: DataFrame, late_minutes: int = 30, very_late_hours: int = 24) -> DataFrame:
    """Per UTC day of writing: lines, late and very late deliveries, worst delay."""
    d = dedup_lines(lines.where(F.col("ts").isNotNull()), "ts", "received_at")
    delay = seconds_between(F.col("received_at"), F.col("ts"))
    return (
        d.select(utc_date(F.col("ts")).alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("delay") > late_minutes * 60).alias("n_late"),
            F.count_if(F.col("delay") > very_late_hours * 3600).alias("n_very_late"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def log_volume_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per UTC hour and level, with the run contributing most.

    Counted per ``(hour, level, run_id)`` first, so the dominant run is
    one row per hour before the final grouping.
    """
    d = dedup_lines(lines.where(F.col("ts").isNotNull()), "ts", "level")
    per_run = d.groupBy(utc_hour(F.col("ts")).alias("hour"), "level", "run_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Largest count wins; on ties the smaller run_id (larger -run_id).
    top = F.max(F.struct(F.col("n"), (-F.col("run_id")).alias("neg_run")))
    return (
        per_run.groupBy("hour", "level")
        .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_runs"), top.alias("top"))
        .select(
            "hour",
            "level",
            F.col("n_lines").cast("long").alias("n_lines"),
            "n_runs",
            (-F.col("top.neg_run")).alias("top_run"),
            (F.col("top.n") / F.col("n_lines")).alias("top_share"),
        )
    )


def sessionize(points: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Activity sessions of ``(run_id, ts)`` points, split at gaps over ``gap_minutes``.

    Returns ``run_id, session_start, session_end, n_lines``.

    A plain per-run window would put a run that logs for weeks into one
    task. Instead points are ordered within ``(run_id, hour)`` buckets,
    and each bucket learns the last time of the bucket before it from a
    small per-bucket summary (one row per run-hour). A point starts a
    session when the previous point of its run is more than the gap
    earlier; each point's session is the latest start at or before it,
    carried across buckets the same way. Every exchange is keyed by run
    and hour, and the final count is a map-side-combined aggregation.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    pts = points.select(
        "run_id",
        "ts",
        F.floor(F.unix_micros("ts") / MICROS_PER_HOUR).alias("bucket"),
        F.unix_micros("ts").alias("us"),
    )
    # Frames are by value (RANGE), so points with equal times always see
    # the same previous time and the same session start.
    in_bucket = Window.partitionBy("run_id", "bucket").orderBy("us")
    earlier = in_bucket.rangeBetween(Window.unboundedPreceding, -1)
    pts = pts.withColumn("prev_us", F.max("us").over(earlier))

    buckets = pts.groupBy("run_id", "bucket").agg(
        F.max("us").alias("max_us"),
        F.min("us").alias("min_us"),
    )
    by_run = Window.partitionBy("run_id").orderBy("bucket")
    buckets = buckets.withColumn("carry_prev_us", F.lag("max_us").over(by_run))

    pts = pts.join(buckets.select("run_id", "bucket", "carry_prev_us"), ["run_id", "bucket"])
    prev = F.coalesce(F.col("prev_us"), F.col("carry_prev_us"))
    pts = pts.withColumn("is_start", prev.isNull() | ((F.col("us") - prev) > gap_us))

    # Last session start within the bucket up to each point.
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pts = pts.withColumn("start_in_bucket", F.max(F.when(F.col("is_start"), F.col("us"))).over(upto))

    starts = pts.groupBy("run_id", "bucket").agg(F.max(F.when(F.col("is_start"), F.col("us"))).alias("last_start"))
    carried = starts.withColumn(
        "carry_start",
        F.max("last_start").over(by_run.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("run_id", "bucket", "carry_start")

    pts = pts.join(carried, ["run_id", "bucket"])
    session = F.coalesce(F.col("start_in_bucket"), F.col("carry_start"))
    return (
        pts.groupBy("run_id", session.alias("start_us"))
        .agg(F.max("us").alias("end_us"), F.count(F.lit(1)).alias("n_lines"))
        .select(
            "run_id",
            F.timestamp_micros("start_us").alias("session_start"),
            F.timestamp_micros("end_us").alias("session_end"),
            "n_lines",
        )
    )


def run_log_sessions(lines: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per-run activity sessions over de-duplicated dated lines."""
    d = dedup_lines(lines.where(F.col("ts").isNotNull()), "ts")
    return sessionize(d.select("run_id", "ts"), gap_minutes)


def line_template(line: F.Column) -> F.Column:
    """The first line of a message with ids and numbers masked.

    Application ids become ``<app>``, every run of digits ``#``; the
    result is trimmed. Lines differing only in such values share a
    template.
    """
    first = F.split(line, "\n", 2).getItem(0)
    masked = F.regexp_replace(F.regexp_replace(first, APPLICATION_ID, "<app>"), r"\d+", "#")
    return strip_ws(masked)


def warn_error_lines(lines: DataFrame) -> DataFrame:
    """De-duplicated WARN and ERROR lines with a non-null message."""
    return dedup_lines(
        lines.where(F.col("level").isin("WARN", "ERROR") & F.col("line").isNotNull()), "ts", "level", "line"
    )


def error_line_signatures(lines: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Warning and error templates per project with line and run counts.

    Lines are reduced per ``(run_id, level, template)`` before the join to
    the runs table, so the join moves one row per run and template rather
    than every line.
    """
    d = warn_error_lines(lines)
    per_run = d.groupBy("run_id", "level", line_template(F.col("line")).alias("template")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts")
    )
    projects = job_runs.select("run_id", "project").distinct()
    return (
        per_run.join(projects, "run_id", "left")
        .groupBy("project", "level", "template")
        .agg(
            F.sum("n").cast("long").alias("n_lines"),
            F.count(F.lit(1)).alias("n_runs"),
            F.min("first_ts").alias("first_ts"),
        )
    )


def frequent_error_templates(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Templates making up at least ``min_share`` of a day's WARN/ERROR lines.

    Counts are exact: a distributed ``GROUP BY (day, template)`` costs no
    more than a heavy-hitters sketch here and removes all error bounds.
    """
    d = warn_error_lines(lines).where(F.col("ts").isNotNull())
    counts = d.groupBy(utc_date(F.col("ts")).alias("day"), line_template(F.col("line")).alias("template")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    per_day = counts.groupBy("day").agg(F.sum("n_lines").alias("day_lines"))
    return (
        # A row per calendar day: 3.7 million at most, from year 1 to 9999.
        counts.join(F.broadcast(per_day), "day")
        .where(F.col("n_lines") >= F.col("day_lines") * min_share)
        .select("day", "template", "n_lines")
    )


# The password argument of a Hive client command line: "-p, <value>" in
# the printed argument list; DUMMY is the placeholder used when no real
# password was given.
PASSWORD_ARG = r"((?:^|[\[\s,])-p, )(?!DUMMY(?:[,\]]|$))[^,\]]+"
REDACTED = "***"


def redact_line(line: F.Column) -> F.Column:
    return F.regexp_replace(line, PASSWORD_ARG, "$1" + REDACTED)


def redacted_log(lines: DataFrame) -> DataFrame:
    """De-duplicated log with every printed password replaced by ``***``."""
    d = dedup_lines(lines)
    return d.withColumn("line", redact_line(F.col("line")))


def credential_leaks(lines: DataFrame) -> DataFrame:
    """Lines that print a password: ``run_id, seq, redacted``."""
    d = dedup_lines(lines.where(F.col("line").rlike(PASSWORD_ARG)), "line")
    return d.select("run_id", "seq", redact_line(F.col("line")).alias("redacted"))


def write_redacted_log(lines: DataFrame, path: str) -> None:
    """Write the redacted log as Parquet, partitioned by UTC day of writing."""
    redacted = lines_by_day(lines).withColumn("line", redact_line(F.col("line")))
    redacted.write.mode("overwrite").partitionBy("day").parquet(path)
