"""Run outcomes brought together with jobs, clusters, messages and time.

These operators build on the verdicts of :mod:`jobsight.operators.runs`: the
table of all runs that reports read, the messages that go with failure, and
how verdicts changed as evidence came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions import launcher as L
from jobsight.functions.reports import SUCCEEDED, is_json_object, parse_report
from jobsight.operators.logs import line_template
from jobsight.operators.ordered import with_previous
from jobsight.operators.reports import latest_fetches
from jobsight.operators.runs import distinct_runs, hive_run_outcomes, run_verdicts, verdict_column
from jobsight.session import seconds_between


def run_history(job_runs: DataFrame, projects: DataFrame, lines: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """One row per run of the scheduler or the log: job, outcome, duration and cluster use.

    Hive runs are judged by their exit code, all others by launcher events and
    application report; without either they are PENDING. ``mb_seconds`` adds up
    the memory-seconds of every application that the run's log mentions.
    """
    columns = ["project_id", "flow_id", "job_id", "job_type", "submit_user", "submitted_at"]
    logged = lines.groupBy("run_id").agg(F.max("ts").alias("last_ts"))
    owners = projects.select("project_id", F.col("name").alias("project"), "owner")
    ids = F.regexp_extract_all("line", F.lit(f"({L.APPLICATION_ID})"), 1)
    apps = lines.where(F.col("line").contains("application_")).select("run_id", F.explode(ids).alias("app_id")).distinct()
    usage = latest_fetches(raw_reports).select("app_id", (F.col("report.allocatedMB").cast("double") * F.col("report.elapsedTime") / 1000).alias("mb_seconds"))
    used = apps.join(usage, "app_id", "left").groupBy("run_id").agg(F.count("app_id").alias("n_apps"), F.sum("mb_seconds").alias("mb_seconds"))
    verdicts = run_verdicts(lines, raw_reports).select("run_id", "verdict")
    exits = hive_run_outcomes(job_runs, lines).select("run_id", "succeeded")
    exit_outcome = F.when(F.col("succeeded"), "SUCCESS").when(~F.col("succeeded"), "FAILURE")
    outcome = F.when(F.col("job_type") == "hive", exit_outcome).otherwise(F.col("verdict"))
    runs = distinct_runs(job_runs, *columns).join(logged, "run_id", "full").join(owners, "project_id", "left")
    for more in (used, verdicts, exits):
        runs = runs.join(more, "run_id", "left")
    return runs.select(
        "run_id",
        "project",
        "owner",
        *columns[1:],
        F.coalesce(outcome, F.lit("PENDING")).alias("outcome"),
        "last_ts",
        seconds_between(F.col("last_ts"), F.col("submitted_at")).alias("seconds"),
        F.coalesce("n_apps", F.lit(0)).cast("long").alias("n_apps"),
        F.coalesce("mb_seconds", F.lit(0.0)).alias("mb_seconds"),
    )


def failure_signals(lines: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """How much more often failed runs print a warning or error than runs do in general.

    One row per message template of runs that ended, judged with the report
    deciding. A run counts once per template. ``lift`` compares the template's
    share of failed runs with that among all ended runs: above 1, the message
    goes with failure. It is null when no run failed.
    """
    ended = run_verdicts(lines, raw_reports, strict=True).where(F.col("verdict") != "PENDING")
    ended = ended.select("run_id", (F.col("verdict") == "FAILURE").cast("int").alias("failed"))
    loud = lines.where(F.col("level").isin("WARN", "ERROR") & F.col("line").isNotNull())
    printed = loud.select("run_id", line_template(F.col("line")).alias("template")).distinct()
    counts = printed.join(ended, "run_id").groupBy("template").agg(F.sum("failed").alias("n_failed"), F.sum(1 - F.col("failed")).alias("n_succeeded"))
    usual = ended.agg(F.avg("failed")).scalar()
    share = F.col("n_failed") / (F.col("n_failed") + F.col("n_succeeded"))
    return counts.select("template", "n_failed", "n_succeeded", share.alias("fail_share"), F.when(usual > 0, share / usual).alias("lift"))


def _known_states(lines: DataFrame) -> DataFrame:
    """Each run's application id and terminal state as known from ``begin`` up to ``end``."""
    line = F.col("line")
    kind, state, app_id = L.launcher_kind(line), L.launcher_state(line), L.launcher_app_id(line)
    arrived = (
        lines.where(L.is_launcher_line(line))
        .groupBy("run_id", F.col("received_at").alias("begin"))
        .agg(
            F.min(F.when((kind == "info") & app_id.isNotNull(), F.struct("seq", app_id.alias("app_id")))).alias("first_id"),
            F.min(F.when((kind == "state") & L.is_terminal(state), F.struct("seq", state.alias("state")))).alias("ended"),
        )
    )
    by_arrival = Window.partitionBy("run_id").orderBy("begin")
    return arrived.select(
        "run_id",
        "begin",
        F.lead("begin").over(by_arrival).alias("end"),
        F.min("first_id").over(by_arrival)["app_id"].alias("app_id"),
        F.min("ended").over(by_arrival)["state"].alias("terminal_state"),
    )


def _success_reported(raw_reports: DataFrame) -> DataFrame:
    """The times ``since`` to ``until`` in which an application's current report is a success."""
    fetch = F.struct(is_json_object(F.col("body")).alias("readable"), "body")
    fetches = raw_reports.groupBy("app_id", "fetched_at").agg(F.max(fetch).alias("fetch"))
    status = parse_report(F.col("fetch.body"))["finalAppStatus"]
    fetches = fetches.select("app_id", "fetched_at", F.coalesce(status == SUCCEEDED, F.lit(False)).alias("good"))
    fetches = with_previous(fetches, ["app_id"], "fetched_at", "good", "good", "before")
    changes = fetches.where(F.col("good") != F.coalesce("before", F.lit(False)))
    until = F.lead("fetched_at").over(Window.partitionBy("app_id").orderBy("fetched_at"))
    return changes.select("app_id", F.col("fetched_at").alias("since"), until.alias("until"), "good").where("good").drop("good")


def verdict_history(lines: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """The verdict of each launched run over time, by what had arrived at each moment.

    Lines arrive at ``received_at``, reports at ``fetched_at``. One row per run
    and unbroken period with the same verdict, from ``valid_from`` up to
    ``valid_to``, which is null for the last. Copies change nothing.

    A report matters only while the launcher's own word is a failure, so only
    those periods are joined with the reports.
    """
    known = _known_states(lines)
    open_to_doubt = F.coalesce((F.col("terminal_state") != "FINISHED") & F.col("app_id").isNotNull(), F.lit(False))
    overlap = (known["app_id"] == F.col("r.app_id")) & (F.coalesce(F.col("until") > F.col("begin"), F.lit(True))) & (F.coalesce(F.col("since") < F.col("end"), F.lit(True)))
    cleared = known.where(open_to_doubt).join(_success_reported(raw_reports).alias("r"), overlap)
    moment = "struct<at: timestamp, good: boolean>"
    moments = F.array(
        F.struct(F.greatest("since", "begin").alias("at"), F.lit(True).alias("good")).cast(moment),
        F.when(F.coalesce(F.col("until") < F.col("end"), F.col("until").isNotNull()), F.struct(F.col("until").alias("at"), F.lit(False).alias("good")).cast(moment)),
    )
    cleared = cleared.select("run_id", "terminal_state", F.explode(F.array_compact(moments)).alias("m")).select("run_id", "terminal_state", "m.*")
    own = known.select("run_id", "terminal_state", F.col("begin").alias("at"), F.lit(False).alias("good"))
    judged = own.unionByName(cleared).groupBy("run_id", "at").agg(F.max("terminal_state").alias("terminal_state"), F.max("good").alias("good"))
    verdict = verdict_column(F.col("terminal_state"), F.when(F.col("good"), SUCCEEDED))
    by_time = Window.partitionBy("run_id").orderBy("at")
    periods = judged.select("run_id", "at", verdict.alias("verdict")).withColumn("before", F.lag("verdict").over(by_time))
    periods = periods.where(~F.col("verdict").eqNullSafe(F.col("before")))
    return periods.select("run_id", F.col("at").alias("valid_from"), F.lead("at").over(by_time).alias("valid_to"), "verdict")
