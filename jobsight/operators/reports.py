"""Application reports: from fetched bodies to one typed row per application.

The history service may be asked about an application several times (for
example once while it still runs and once after it ends). The current
report of an application is its latest fetch; among fetches at the same
instant a readable JSON object beats an unreadable body, then the greater
body text wins, so the choice never depends on input order.

The reduction is a ``max`` over a struct per ``app_id``: Spark combines
map-side, so an application fetched many times costs one row per task in
the shuffle, and only the winning body is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.reports import SUCCEEDED, is_json_object, parse_report, typed_report_columns
from jobsight.operators.ordered import with_previous
from jobsight.operators.quantiles import exact_percentiles
from jobsight.session import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date, utc_hour

REPORT_TABLE_COLUMNS = [
    "app_id",
    "fetched_at",
    "app_state",
    "final_status",
    "diagnostics",
    "name",
    "queue",
    "app_type",
    "started_at",
    "finished_at",
    "allocated_mb",
    "malformed",
    "body",
]


def latest_fetches(raw: DataFrame) -> DataFrame:
    """One row per ``app_id``: its current fetch, flagged and parsed.

    Columns: ``app_id, fetched_at, body, malformed, report`` where
    ``report`` is the parsed struct (null when malformed).
    """
    ranked = raw.select(
        "app_id",
        F.struct(
            F.col("fetched_at"),
            is_json_object(F.col("body")).alias("readable"),
            F.col("body"),
        ).alias("fetch"),
    )
    winners = ranked.groupBy("app_id").agg(F.max("fetch").alias("fetch"))
    return winners.select(
        "app_id",
        F.col("fetch.fetched_at").alias("fetched_at"),
        F.col("fetch.body").alias("body"),
        (~F.col("fetch.readable")).alias("malformed"),
        parse_report(F.col("fetch.body")).alias("report"),
    )


def report_table(raw: DataFrame) -> DataFrame:
    """Typed current-report table, one row per application.

    Unreadable bodies (null, empty, HTML, cut-off JSON) stay as rows with
    ``malformed = true`` and null parsed fields; values keep their case.
    """
    latest = latest_fetches(raw)
    return latest.select(
        "app_id",
        "fetched_at",
        *typed_report_columns(F.col("report")),
        "malformed",
        "body",
    )


def app_status(launcher_ids: DataFrame, raw: DataFrame) -> DataFrame:
    """Current ``appState`` for each distinct application id runs reported.

    ``launcher_ids`` has an ``app_id`` column (launcher events). Unknown or
    unreadable reports give a null state.
    """
    ids = launcher_ids.select("app_id").where(F.col("app_id").isNotNull()).distinct()
    latest = latest_fetches(raw).select("app_id", F.col("report.appState").alias("app_state"))
    return ids.join(latest, "app_id", "left")


def queue_resource_usage(raw: DataFrame) -> DataFrame:
    """Applications, memory-seconds and failed applications per queue and day.

    Day is the UTC date the application started. Only readable current
    reports with a queue and both start and finish times count.
    """
    latest = latest_fetches(raw).where(~F.col("malformed"))
    r = F.col("report")
    apps = latest.select(
        r["queue"].alias("queue"),
        r["startedTime"].alias("started_ms"),
        r["finishedTime"].alias("finished_ms"),
        (r["allocatedMB"].cast("double") * r["elapsedTime"].cast("double") / 1000.0).alias("mb_seconds"),
        r["finalAppStatus"].alias("final_status"),
    ).where(
        F.col("queue").isNotNull()
        & F.col("started_ms").isNotNull()
        & (F.col("started_ms") != 0)
        & F.col("finished_ms").isNotNull()
        & (F.col("finished_ms") != 0)
    )
    return apps.groupBy("queue", utc_date(F.timestamp_millis("started_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.sum("mb_seconds").alias("mb_seconds"),
        F.count_if(F.coalesce(F.col("final_status") != SUCCEEDED, F.lit(True))).alias("failed_apps"),
    )


def approx_distinct_apps(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct applications and users per queue and start day.

    Uses DataSketches HLL sketches (``hll_sketch_agg``), which merge
    map-side, so the cost is one sketch (at most ``2^lg_config_k`` bytes)
    per task and group whatever the number of fetches; repeated fetches
    never inflate the estimate. Small groups are counted in the sketch's
    exact coupon mode; large ones with about ``1.04 / sqrt(2^lg_config_k)``
    relative standard error (0.8% at the default).
    """
    parsed = raw.where(is_json_object(F.col("body"))).select(
        "app_id", F.from_json("body", "queue string, user string, startedTime bigint").alias("r")
    )
    fetches = parsed.select(
        "app_id",
        F.col("r.queue").alias("queue"),
        F.col("r.user").alias("user"),
        F.col("r.startedTime").alias("started_ms"),
    ).where(F.col("queue").isNotNull() & (F.col("started_ms") > 0))
    return fetches.groupBy("queue", utc_date(F.timestamp_millis("started_ms")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("app_id", lg_config_k)).alias("apps"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_config_k)), F.lit(0)).alias("users"),
    )


def queue_wait_times(raw: DataFrame) -> DataFrame:
    """How long applications waited in each queue before starting, per UTC hour.

    From current readable reports with a queue and both submission and
    start times: ``n_apps``, mean, exact 95th percentile (linear
    interpolation, computed across range partitions) and maximum of
    ``startedTime - submittedTime`` in seconds, per queue and hour of
    submission. Sizing queues needs the tail, not just the mean.
    """
    r = F.col("report")
    waits = (
        latest_fetches(raw)
        .where(~F.col("malformed"))
        .select(
            r["queue"].alias("queue"),
            r["submittedTime"].alias("submitted_ms"),
            r["startedTime"].alias("started_ms"),
        )
        .where(F.col("queue").isNotNull() & (F.col("submitted_ms") > 0) & (F.col("started_ms") > 0))
        .select(
            "queue",
            utc_hour(F.timestamp_millis("submitted_ms")).alias("hour"),
            ((F.col("started_ms") - F.col("submitted_ms")) / 1000.0).alias("wait_s"),
        )
    )
    stats = waits.groupBy("queue", "hour").agg(F.avg("wait_s").alias("mean_wait_s"), F.max("wait_s").alias("max_wait_s"))
    tails = exact_percentiles(waits, ["queue", "hour"], "wait_s", {"p95_wait_s": 0.95}, count_col="n_apps")
    return tails.join(stats, ["queue", "hour"]).select("queue", "hour", "n_apps", "mean_wait_s", "p95_wait_s", "max_wait_s")


def queue_concurrency_peaks(raw: DataFrame) -> DataFrame:
    """Each queue's daily peaks of running applications and of the memory they hold.

    An application runs from its start up to its finish, or up to the fetch of
    its report when that names no finish. One row per queue and UTC day on which
    one of them runs: ``peak_apps``, ``peak_mb`` and the first instant of that
    memory peak, ``peak_at``. The two peaks may lie apart.

    What starts and ends is added up per hour first; running sums then start
    from the hour's total, so the busiest queue is spread over as many tasks
    as it has hours.
    """
    apps = (
        report_table(raw)
        .where(~F.col("malformed") & F.col("queue").isNotNull())
        .select(
            "queue",
            F.unix_micros("started_at").alias("begin"),
            F.unix_micros(F.coalesce("finished_at", "fetched_at")).alias("end"),
            F.coalesce("allocated_mb", F.lit(0)).cast("long").alias("mb"),
        )
        .where(F.col("begin") < F.col("end"))
    )
    day = F.lit(MICROS_PER_DAY)
    first, last = F.floor(F.col("begin") / day) + 1, F.floor((F.col("end") - 1) / day)
    # Who runs past midnight counts on the next day too, so that instant is one to look at.
    midnights = F.when(first <= last, F.transform(F.sequence(first, last), lambda d: F.struct((d * day).alias("us"), F.lit(0).alias("apps"), F.lit(0).cast("long").alias("mb"))))
    changes = F.concat(
        F.array(
            F.struct(F.col("begin").alias("us"), F.lit(1).alias("apps"), F.col("mb").alias("mb")),
            F.struct(F.col("end").alias("us"), F.lit(-1).alias("apps"), (-F.col("mb")).alias("mb")),
        ),
        F.coalesce(midnights, F.array()),
    )
    steps = (
        apps.select("queue", F.explode(changes).alias("c"))
        .groupBy("queue", F.col("c.us").alias("us"))
        .agg(F.sum("c.apps").alias("apps"), F.sum("c.mb").alias("mb"))
        .withColumn("hour", F.floor(F.col("us") / MICROS_PER_HOUR))
    )
    earlier = Window.partitionBy("queue").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("queue", "hour").agg(F.sum("apps").alias("apps"), F.sum("mb").alias("mb"))
    hours = hours.select("queue", "hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("apps", "mb")))
    within = Window.partitionBy("queue", "hour").orderBy("us")
    running = steps.select("queue", "hour", "us", *(F.sum(c).over(within).alias(c) for c in ("apps", "mb"))).join(hours, ["queue", "hour"])
    running = running.select("queue", "us", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("apps", "mb"))).where(F.col("apps") > 0)
    peaks = running.groupBy("queue", utc_date(F.timestamp_micros("us")).alias("day")).agg(
        F.max("apps").alias("peak_apps"), F.max(F.struct("mb", (-F.col("us")).alias("back"))).alias("peak")
    )
    return peaks.select("queue", "day", "peak_apps", F.col("peak.mb").alias("peak_mb"), F.timestamp_micros(-F.col("peak.back")).alias("peak_at"))


def report_state_changes(raw: DataFrame) -> DataFrame:
    """Changes of state or final status between consecutive report fetches.

    Readable fetches of each application, repeated copies once, ordered by
    ``fetched_at`` (then body text); one row per fetch whose ``appState``
    or ``finalAppStatus`` differs from the previous fetch's, null counting
    as a value. Shows how applications moved (RUNNING to FINISHED, status
    corrections) as the scheduler saw them. The previous fetch comes from
    a time-bucketed lookup, so an application polled very often is not
    one task.
    """
    fetches = (
        raw.where(is_json_object(F.col("body")))
        .select("app_id", "fetched_at", "body")
        .distinct()
        .withColumn("r", F.from_json("body", "appState string, finalAppStatus string"))
        .select(
            "app_id",
            "fetched_at",
            "body",
            F.struct(
                F.col("fetched_at"),
                F.col("r.appState").alias("state"),
                F.col("r.finalAppStatus").alias("final_status"),
            ).alias("fetch"),
        )
    )
    ordered = with_previous(fetches, ["app_id"], "fetched_at", "body", "fetch", "prev")
    changed = ordered.where(
        F.col("prev").isNotNull()
        & (
            ~F.col("prev.state").eqNullSafe(F.col("fetch.state"))
            | ~F.col("prev.final_status").eqNullSafe(F.col("fetch.final_status"))
        )
    )
    return changed.select(
        "app_id",
        F.col("prev.fetched_at").alias("prev_fetched_at"),
        "fetched_at",
        F.col("prev.state").alias("prev_state"),
        F.col("fetch.state").alias("state"),
        F.col("prev.final_status").alias("prev_final_status"),
        F.col("fetch.final_status").alias("final_status"),
    )
