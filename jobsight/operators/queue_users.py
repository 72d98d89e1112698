"""Distinct users per queue, from small summaries that can be combined.

A summary is a theta sketch of the users that one queue had on one day. Sketches
can be united and intersected, so questions about any range of days and any two
queues are answered without reading a report again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.reports import parse_report
from jobsight.session import epoch_millis_to_ts, utc_date

#: A sketch keeps 2 ** LG_ENTRIES hashes (128 kB) at most: up to as many users are
#: counted exactly, more with a standard error of 0.8%.
LG_ENTRIES = 14


def summarise_queue_users(raw_reports: DataFrame) -> DataFrame:
    """``queue, day, users``: a sketch of the users whose applications started in a queue on a UTC day."""
    report = raw_reports.select(parse_report(F.col("body")).alias("r")).where("r.queue IS NOT NULL AND r.user IS NOT NULL AND r.startedTime > 0")
    day = utc_date(epoch_millis_to_ts(F.col("r.startedTime")))
    return report.groupBy(F.col("r.queue").alias("queue"), day.alias("day")).agg(F.theta_sketch_agg("r.user", LG_ENTRIES).alias("users"))


def shared_users(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Users of every two queues, and of both, in the ``days`` that end with each day of the table.

    Returns last_day, queue_a, queue_b (in code point order), users_a, users_b
    and users_both; the counts are estimates.
    """
    last_days = summaries.select(F.col("day").alias("last_day")).distinct()
    covered = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("last_day")
    spread = summaries.select("queue", "users", covered).join(last_days, "last_day")
    weeks = spread.groupBy("last_day", "queue").agg(F.theta_union_agg("users", LG_ENTRIES).alias("users"))
    a, b = (weeks.select("last_day", F.col("queue").alias(f"queue_{x}"), F.col("users").alias(x)) for x in "ab")
    estimate = F.theta_sketch_estimate
    return a.join(b, "last_day").where("queue_a < queue_b").select(
        "last_day",
        "queue_a",
        "queue_b",
        estimate("a").alias("users_a"),
        estimate("b").alias("users_b"),
        estimate(F.theta_intersection("a", "b")).alias("users_both"),
    )
