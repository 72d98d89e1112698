"""Run history: launcher events, application ids, terminal states, verdicts.

A scheduler run that launches a Spark application logs the launcher's
callbacks (see :mod:`jobsight.functions.launcher`). From those lines and
the cluster's application reports these operators decide, for every run
at once, which application it launched, how the launcher saw it end, and
whether the run succeeded.

Rules, per run, ordered by the line number ``seq`` (never by arrival):

* the application id is the first id on an ``info`` event; a later,
  different id is counted as a conflict but not adopted;
* the terminal state is the first ``state`` event whose state is
  FINISHED, FAILED, KILLED or LOST;
* the verdict is PENDING without a terminal state; otherwise SUCCESS
  when the report's final status is exactly ``SUCCEEDED`` or the launcher
  said FINISHED (lenient, the scheduler's historical rule), else FAILURE.
  ``strict=True`` lets an existing report decide either way.

Scale: the per-run reductions are ``min`` over ``(seq, value)`` structs,
which Spark combines map-side, so a run that writes a large share of all
lines costs one partial row per task; being idempotent they also need no
de-duplication of re-delivered lines. Where counts do need it, copies are
removed with ``distinct`` over the parsed columns, which hashes on
``(run_id, seq, ...)`` and so spreads a hot run over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions import launcher as L
from jobsight.functions.reports import SUCCEEDED
from jobsight.operators.ordered import with_previous
from jobsight.operators.reports import latest_fetches


def launcher_rows(lines: DataFrame) -> DataFrame:
    """Launcher events parsed from log lines, re-delivered copies included.

    Reductions that are ``min``/``max`` over ``(seq, value)`` give the same
    result with or without copies, so they start here and skip the
    de-duplicating shuffle entirely.
    """
    return lines.where(L.is_launcher_line(F.col("line"))).select(
        "run_id",
        "seq",
        "ts",
        L.launcher_kind(F.col("line")).alias("kind"),
        L.launcher_state(F.col("line")).alias("state"),
        L.launcher_app_id(F.col("line")).alias("app_id"),
    )


def launcher_events(lines: DataFrame) -> DataFrame:
    """Launcher events, one per distinct ``(run_id, seq)``.

    Copies of a line are identical rows, so ``distinct`` (a hash
    aggregation keyed on the parsed columns) removes them; the filter runs
    first, so only launcher lines are exchanged.
    """
    return launcher_rows(lines).distinct()


def run_app_ids(events: DataFrame) -> DataFrame:
    """Each run's application id and the number of later conflicting reports.

    One row per run with at least one event. Two aggregation levels keep a
    hot run cheap: first per ``(run_id, app_id)``, then per run over the
    handful of distinct ids.
    """
    per_id = (
        events.where((F.col("kind") == "info") & F.col("app_id").isNotNull())
        .groupBy("run_id", "app_id")
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
    )
    ids = per_id.groupBy("run_id").agg(
        F.min_by("app_id", "first_seq").alias("app_id"),
        (F.sum("n") - F.min_by("n", "first_seq")).alias("id_changes"),
    )
    runs = events.select("run_id").distinct()
    return runs.join(ids, "run_id", "left").select(
        "run_id", "app_id", F.coalesce(F.col("id_changes"), F.lit(0)).cast("long").alias("id_changes")
    )


def app_id_conflicts(events: DataFrame) -> DataFrame:
    """Runs whose launcher reported more than one id: kept and other ids."""
    per_id = (
        events.where((F.col("kind") == "info") & F.col("app_id").isNotNull())
        .groupBy("run_id", "app_id")
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("times"))
    )
    kept = per_id.groupBy("run_id").agg(F.min_by("app_id", "first_seq").alias("kept_id"))
    return (
        per_id.join(kept, "run_id")
        .where(F.col("app_id") != F.col("kept_id"))
        .select(
            "run_id",
            F.col("kept_id").alias("app_id"),
            F.col("app_id").alias("other_id"),
            "first_seq",
            "times",
        )
    )


def run_terminal_states(events: DataFrame) -> DataFrame:
    """Each run's first ending state and the ``seq`` it was reported at."""
    ended = F.when(
        (F.col("kind") == "state") & L.is_terminal(F.col("state")),
        F.struct(F.col("seq"), F.col("state")),
    )
    return (
        events.groupBy("run_id")
        .agg(F.min(ended).alias("end"))
        .select(
            "run_id",
            F.col("end.state").alias("terminal_state"),
            F.col("end.seq").alias("ended_seq"),
        )
    )


#: How far along each state is; a run never goes back. Of the last four it keeps the first.
STATE_RANKS = {"UNKNOWN": 0, "CONNECTED": 1, "SUBMITTED": 2, "RUNNING": 3} | dict.fromkeys(L.TERMINAL_STATES, 4)
#: Lines of a run that are put in order together.
LINES_TOGETHER = 100_000


def illegal_steps(lines: DataFrame) -> DataFrame:
    """Runs whose launcher events come in an impossible order, with the first such step.

    A step leads from one event to the next by ``seq``. It is illegal when the
    state falls back or when one ending state follows another. Events with
    other states are passed over. A long run is spread over tasks: its lines are
    put in order block by block, and each block hands its last state on.
    """
    events = launcher_rows(lines).where(F.col("state").isin(*STATE_RANKS)).select("run_id", "seq", "state").distinct()
    steps = with_previous(events, ["run_id"], "seq", "state", "state", "before", LINES_TOGETHER)
    ranks = F.create_map(*(F.lit(x) for pair in STATE_RANKS.items() for x in pair))
    rank, rank_before = ranks[F.col("state")], ranks[F.col("before")]
    illegal = steps.where((rank < rank_before) | (L.is_terminal(F.col("before")) & (F.col("state") != F.col("before"))))
    first = F.min(F.struct("seq", F.col("before").alias("from_state"), F.col("state").alias("to_state"))).alias("first")
    return illegal.groupBy("run_id").agg(first, F.count("*").alias("n_illegal")).select("run_id", "first.*", "n_illegal")


def state_parts() -> list[F.Column]:
    """``first_id`` = min ``(seq, app_id)`` over info events with an id, and
    ``end`` = min ``(seq, state)`` over terminal state events.

    Both are ``min`` over structs: order-independent and idempotent, so
    parts computed from any split of the events (micro-batches, daily
    loads, re-deliveries) combine with :func:`merged_parts` into the
    parts of the whole.
    """
    first_id = F.when(
        (F.col("kind") == "info") & F.col("app_id").isNotNull(), F.struct(F.col("seq"), F.col("app_id"))
    )
    ended = F.when(
        (F.col("kind") == "state") & L.is_terminal(F.col("state")), F.struct(F.col("seq"), F.col("state"))
    )
    return [F.min(first_id).alias("first_id"), F.min(ended).alias("end")]


def merged_parts() -> list[F.Column]:
    return [F.min("first_id").alias("first_id"), F.min("end").alias("end")]


def run_state_parts(events: DataFrame) -> DataFrame:
    """:func:`state_parts` of each run."""
    return events.groupBy("run_id").agg(*state_parts())


def merge_state_parts(parts: DataFrame) -> DataFrame:
    """Combine several rows of parts per run into one."""
    return parts.groupBy("run_id").agg(*merged_parts())


def states_of(parts: DataFrame) -> DataFrame:
    """``run_id, app_id, terminal_state`` (plus the parts and further columns) from state parts."""
    return parts.select(
        "run_id",
        F.col("first_id.app_id").alias("app_id"),
        F.col("end.state").alias("terminal_state"),
        *[c for c in parts.columns if c != "run_id"],
    )


def run_states(events: DataFrame) -> DataFrame:
    """``run_id, app_id, terminal_state`` in one pass over the events.

    The first info id and first terminal state are both ``min`` over
    ``(seq, value)`` structs, so a single map-side-combined aggregation
    per run suffices.
    """
    return states_of(run_state_parts(events)).select("run_id", "app_id", "terminal_state")


def verdict_column(terminal_state: F.Column, final_status: F.Column, strict: bool = False) -> F.Column:
    """PENDING / SUCCESS / FAILURE from a terminal state and report status."""
    if strict:
        judged = (
            F.when(final_status == SUCCEEDED, "SUCCESS")
            .when(final_status.isNotNull(), "FAILURE")
            .when(terminal_state == "FINISHED", "SUCCESS")
            .otherwise("FAILURE")
        )
    else:
        judged = F.when(
            F.coalesce(final_status == SUCCEEDED, F.lit(False)) | (terminal_state == "FINISHED"), "SUCCESS"
        ).otherwise("FAILURE")
    return F.when(terminal_state.isNull(), "PENDING").otherwise(judged)


VERDICT_COLUMNS = ["run_id", "app_id", "terminal_state", "final_status", "verdict"]


def judge_runs(states: DataFrame, raw_reports: DataFrame, strict: bool = False, keep_parts: bool = False) -> DataFrame:
    """Verdicts for run states (``run_id, app_id, terminal_state``).

    The reports side is one row per application after reduction; Spark
    broadcasts it when its size estimate allows and shuffles otherwise.
    ``keep_parts`` keeps the ``first_id``/``end`` state columns so a stored
    verdict table can later be merged with new events.
    """
    return judge_states(states, report_statuses(raw_reports), strict, keep_parts)


def report_statuses(raw_reports: DataFrame) -> DataFrame:
    """``app_id, final_status`` of each application's current report."""
    return latest_fetches(raw_reports).select("app_id", F.col("report.finalAppStatus").alias("final_status"))


def judge_states(states: DataFrame, statuses: DataFrame, strict: bool = False, keep_parts: bool = False) -> DataFrame:
    """Verdicts for run states given ``app_id, final_status`` per application.

    Further columns of ``statuses`` are kept behind the verdict, and with
    ``keep_parts`` those of ``states``, such as the state parts.
    Runs without an application id skip the join: as null keys they would
    all hash to one partition of the join, and they match nothing anyway.
    """
    with_id = states.where(F.col("app_id").isNotNull()).join(statuses, "app_id", "left")
    without_id = states.where(F.col("app_id").isNull()).withColumn("final_status", F.lit(None).cast("string"))
    joined = with_id.unionByName(without_id, allowMissingColumns=True)
    extra = [c for c in statuses.columns if c not in VERDICT_COLUMNS] + [c for c in states.columns if keep_parts and c not in VERDICT_COLUMNS]
    return joined.select(
        *VERDICT_COLUMNS[:4],
        verdict_column(F.col("terminal_state"), F.col("final_status"), strict).alias("verdict"),
        *extra,
    )


def verdict_state(lines: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Default verdicts with the state parts needed to merge later lines."""
    return judge_runs(states_of(run_state_parts(launcher_rows(lines))), raw_reports, keep_parts=True)


def run_verdicts(lines: DataFrame, raw_reports: DataFrame, strict: bool = False) -> DataFrame:
    """Verdict per launched run from its log lines and application report."""
    return judge_runs(run_states(launcher_rows(lines)), raw_reports, strict)


def run_diagnostics(lines: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Ended runs whose readable report is not a success, with its text.

    Selection follows the report, not the verdict: a FINISHED run whose
    report failed is listed although the lenient verdict calls it a
    success.
    """
    states = run_states(launcher_rows(lines)).where(
        F.col("terminal_state").isNotNull() & F.col("app_id").isNotNull()
    )
    reports = latest_fetches(raw_reports).where(~F.col("malformed")).select(
        "app_id",
        F.col("report.finalAppStatus").alias("final_status"),
        F.col("report.diagnosticsInfo").alias("diagnostics"),
    )
    return (
        states.join(reports, "app_id")
        .where(F.col("final_status").isNotNull() & (F.col("final_status") != SUCCEEDED))
        .select("run_id", "app_id", "terminal_state", "final_status", "diagnostics")
    )


def finished_but_failed(verdicts: DataFrame) -> DataFrame:
    """Runs the launcher called FINISHED whose report says otherwise."""
    return verdicts.where(
        (F.col("terminal_state") == "FINISHED")
        & F.col("final_status").isNotNull()
        & (F.col("final_status") != SUCCEEDED)
    ).select(
        "run_id",
        "app_id",
        "final_status",
        verdict_column(F.col("terminal_state"), F.col("final_status"), False).alias("default_verdict"),
        verdict_column(F.col("terminal_state"), F.col("final_status"), True).alias("strict_verdict"),
    )


def run_label(project: F.Column, flow_id: F.Column, exec_id: F.Column, attempt: F.Column) -> F.Column:
    """``azk_<project>_<flow>_<exec>.<attempt>``; a null part prints ``null``.

    This is the name the scheduler gives the cluster jobs a run submits,
    so it ties runs to applications. Never parse it back: names contain
    ``_``.
    """
    return F.format_string("azk_%s_%s_%s.%s", project, flow_id, exec_id, attempt)


def distinct_runs(job_runs: DataFrame, *columns: str) -> DataFrame:
    """job_runs with copies of a run removed, keeping ``run_id`` and ``columns``.

    Copies are identical rows, so ``distinct`` over the projected columns
    (a hash aggregation) is enough; with no columns all are kept.
    """
    if columns:
        return job_runs.select("run_id", *[c for c in columns if c != "run_id"]).distinct()
    return job_runs.distinct()


def run_labels(job_runs: DataFrame) -> DataFrame:
    runs = distinct_runs(job_runs, "project", "flow_id", "exec_id", "attempt")
    return runs.select(
        "run_id", run_label(F.col("project"), F.col("flow_id"), F.col("exec_id"), F.col("attempt")).alias("label")
    )


def runs_apps_by_label(job_runs: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Runs matched to the applications whose report name is the run label.

    An equi-join on the label text; Hive runs are matched as well as
    Spark runs, since both name their cluster jobs this way.
    """
    labels = run_labels(job_runs)
    apps = latest_fetches(raw_reports).where(~F.col("malformed")).select(
        "app_id",
        F.col("report.name").alias("label"),
        F.col("report.type").alias("app_type"),
        F.col("report.finalAppStatus").alias("final_status"),
        F.col("report.elapsedTime").alias("elapsed_ms"),
    )
    return labels.join(apps, "label").select("run_id", "app_id", "app_type", "final_status", "elapsed_ms")


# "process exited with code N" as printed by a Hive job's client.
EXIT_LINE = r"process exited with code (-?\d+)"


def hive_run_outcomes(job_runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Exit code, applications submitted and success of each Hive run.

    The exit code comes from the highest-``seq`` exit line; applications
    are the distinct ids printed anywhere in the run's log.
    """
    runs = job_runs.where(F.col("job_type") == "hive").select("run_id").distinct()
    lines = lines.where(F.col("line").isNotNull()).select("run_id", "seq", "line")
    exits = (
        lines.where(F.col("line").rlike(EXIT_LINE))
        .select("run_id", F.struct("seq", F.regexp_extract("line", EXIT_LINE, 1).cast("int").alias("code")).alias("e"))
        .groupBy("run_id")
        .agg(F.max("e").alias("e"))
        .select("run_id", F.col("e.code").alias("exit_code"))
    )
    apps = (
        lines.where(F.col("line").contains("application_"))
        .select("run_id", F.explode(F.regexp_extract_all("line", F.lit("(" + L.APPLICATION_ID + ")"), 1)).alias("app"))
        .groupBy("run_id")
        .agg(F.count_distinct("app").alias("n_apps"))
    )
    out = runs.join(exits, "run_id", "left").join(apps, "run_id", "left")
    return out.select(
        "run_id",
        "exit_code",
        F.coalesce(F.col("n_apps"), F.lit(0)).cast("long").alias("n_apps"),
        F.when(F.col("exit_code").isNotNull(), F.col("exit_code") == 0).alias("succeeded"),
    )
