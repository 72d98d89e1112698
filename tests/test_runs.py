"""Run-history rules on small made-up logs (ids and states are invented)."""

import datetime as dt

from pyspark.sql import functions as F

from jobsight.operators import runs as R
from jobsight.operators.reports import report_table
from jobsight.sources.tables import APP_REPORTS_RAW_SCHEMA, RUN_LOG_LINES_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def lines_df(spark, rows):
    data = [(run, seq, T0 + dt.timedelta(seconds=seq), "INFO", line, T0) for run, seq, line in rows]
    return spark.createDataFrame(data, RUN_LOG_LINES_SCHEMA)


def info(app):
    return f"[info changed]state = SUBMITTED, appid = {app}"


def state(s, app="null"):
    return f"[state changed]state = {s}, appid = {app}"


def test_null_and_empty_ids_are_null(spark):
    ev = R.launcher_events(lines_df(spark, [(1, 1, info("null")), (1, 2, "[info changed]state = RUNNING, appid = ")]))
    assert [r.app_id for r in ev.collect()] == [None, None]


def test_first_id_wins_and_later_ids_count_as_changes(spark):
    rows = [(1, 1, info("null")), (1, 2, info("")), (1, 3, info("A")), (1, 4, info("B")), (1, 5, info("B")), (1, 6, info("A"))]
    out = R.run_app_ids(R.launcher_events(lines_df(spark, rows))).collect()
    assert [(r.app_id, r.id_changes) for r in out] == [("A", 2)]


def test_id_only_on_state_events_gives_null(spark):
    out = R.run_app_ids(R.launcher_events(lines_df(spark, [(2, 1, state("RUNNING", "A"))]))).collect()
    assert [(r.app_id, r.id_changes) for r in out] == [(None, 0)]


def test_terminal_state_rules(spark):
    rows = [
        (1, 1, "[info changed]state = FINISHED, appid = A"),
        (2, 1, state("FINISHED")),
        (2, 2, state("LOST")),
        (3, 5, state("KILLED")),
        (3, 2, state("RUNNING")),
        (4, 1, "[Info changed]state = FINISHED, appid = A"),
    ]
    out = {r.run_id: (r.terminal_state, r.ended_seq) for r in R.run_terminal_states(R.launcher_events(lines_df(spark, rows))).collect()}
    assert out == {1: (None, None), 2: ("FINISHED", 1), 3: ("KILLED", 5)}


def test_repeated_lines_and_order_do_not_matter(spark):
    rows = [(1, 3, info("B")), (1, 2, info("A")), (1, 2, info("A")), (1, 4, state("FAILED"))]
    out = R.run_app_ids(R.launcher_events(lines_df(spark, rows))).collect()
    assert [(r.app_id, r.id_changes) for r in out] == [("A", 1)]


def reports_df(spark, rows):
    return spark.createDataFrame([(a, T0, 200, b) for a, b in rows], APP_REPORTS_RAW_SCHEMA)


def test_verdict_table_both_modes(spark):
    rows = []
    cases = {
        10: ("FINISHED", "SUCCEEDED", "SUCCESS", "SUCCESS"),
        11: ("FINISHED", "FAILED", "SUCCESS", "FAILURE"),
        12: ("FINISHED", None, "SUCCESS", "SUCCESS"),
        13: ("FAILED", "SUCCEEDED", "SUCCESS", "SUCCESS"),
        14: ("KILLED", "KILLED", "FAILURE", "FAILURE"),
        15: ("LOST", None, "FAILURE", "FAILURE"),
        16: ("FAILED", "succeeded", "FAILURE", "FAILURE"),
        17: (None, "SUCCEEDED", "PENDING", "PENDING"),
    }
    reports = []
    for run, (end, status, _, _) in cases.items():
        app = f"app_{run}"
        rows.append((run, 1, info(app)))
        if end:
            rows.append((run, 2, state(end, app)))
        else:
            rows.append((run, 2, state("RUNNING", app)))
        if status is not None:
            reports.append((app, '{"finalAppStatus": "%s"}' % status))
    lines = lines_df(spark, rows)
    raw = reports_df(spark, reports)
    lenient = {r.run_id: r.verdict for r in R.run_verdicts(lines, raw).collect()}
    strict = {r.run_id: r.verdict for r in R.run_verdicts(lines, raw, strict=True).collect()}
    assert lenient == {k: v[2] for k, v in cases.items()}
    assert strict == {k: v[3] for k, v in cases.items()}


def test_malformed_reports_are_kept_and_flagged(spark):
    raw = reports_df(spark, [("a", ""), ("b", "<html>"), ("c", "{}"), ("d", None), ("e", '{"appState": "RUNNING"')])
    out = {r.app_id: (r.malformed, r.app_state) for r in report_table(raw).collect()}
    assert out == {"a": (True, None), "b": (True, None), "c": (False, None), "d": (True, None), "e": (True, None)}


def test_latest_fetch_wins_with_json_preferred_on_ties(spark):
    later = T0 + dt.timedelta(hours=1)
    raw = spark.createDataFrame(
        [("a", T0, 200, '{"appState": "FINISHED"}'), ("a", later, 200, '{"appState": "RUNNING"}'),
         ("b", T0, 500, "<html>"), ("b", T0, 200, '{"appState": "KILLED"}')],
        APP_REPORTS_RAW_SCHEMA,
    )
    out = {r.app_id: r.app_state for r in report_table(raw).collect()}
    assert out == {"a": "RUNNING", "b": "KILLED"}


def test_run_label_prints_null_parts(spark):
    df = spark.createDataFrame([("p", None, 7, 0)], "project string, flow_id string, exec_id bigint, attempt int")
    assert df.select(R.run_label(*[F.col(c) for c in df.columns])).first()[0] == "azk_p_null_7.0"
