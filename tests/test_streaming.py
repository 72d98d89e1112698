"""Streaming jobs reach the batch result across micro-batches and restarts.

Log lines here are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from jobsight.operators import runs as R
from jobsight.operators.logs import run_log_sessions
from jobsight.sources.keyed_table import KeyedTable
from jobsight.sources.tables import APP_REPORTS_RAW_SCHEMA, RUN_LOG_LINES_SCHEMA
from jobsight.streaming import logs as S
from jobsight.streaming.activity import run_activity, track_run_activity
from jobsight.streaming.alarms import silent_run_alarms

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _rows():
    rows = []
    for run in range(1, 6):
        rows.append((run, 1, "[state changed]state = CONNECTED, appid = null"))
        rows.append((run, 2, f"[info changed]state = SUBMITTED, appid = app_{run}"))
        if run % 2:
            rows.append((run, 3, f"[info changed]state = RUNNING, appid = other_{run}"))
        rows.append((run, 4, "[state changed]state = FINISHED, appid = x" if run != 5 else "plain line"))
        rows.append((run, 5, "[state changed]state = LOST, appid = x"))
    return [(r, s, T0 + dt.timedelta(minutes=7 * s + r), "INFO", line, T0 + dt.timedelta(minutes=7 * s + r + 1)) for r, s, line in rows]


def _write_files(spark, rows, folder):
    for i, row in enumerate(rows):
        spark.createDataFrame([row], RUN_LOG_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_run_states_equal_batch_with_reversed_arrival_and_restart(spark, tmp_path):
    rows = _rows()
    batch = {r.run_id: (r.app_id, r.terminal_state) for r in R.run_states(R.launcher_events(spark.createDataFrame(rows, RUN_LOG_LINES_SCHEMA))).collect()}
    source, table_path, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    reversed_rows = list(reversed(rows)) + rows[:3]
    half = len(reversed_rows) // 2
    _write_files(spark, reversed_rows[:half], source)
    S.track_run_states(S.line_stream(spark, source, 3), table_path, ckpt).awaitTermination()
    _write_files(spark, reversed_rows[half:], source)
    S.track_run_states(S.line_stream(spark, source, 3), table_path, ckpt).awaitTermination()
    streamed = {r.run_id: (r.app_id, r.terminal_state) for r in KeyedTable(spark, table_path, ["run_id"]).current().collect()}
    assert streamed == batch
    assert streamed[1] == ("app_1", "FINISHED") and streamed[5] == ("app_5", "LOST")


def test_sessions_stream_equals_batch_sessions(spark, tmp_path):
    # One run with gaps of exactly 30 minutes (same session) and 31 minutes (new session).
    times = [0, 10, 40, 71, 71, 200]
    rows = [(9, i, T0 + dt.timedelta(minutes=m), "INFO", "x", T0 + dt.timedelta(minutes=m)) for i, m in enumerate(times)]
    rows.append(rows[1])
    source, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    _write_files(spark, rows, source)
    beat = (None, None, T0 + dt.timedelta(days=3), None, None, T0 + dt.timedelta(days=3))
    _write_files(spark, [beat], source)
    S.run_sessions(S.line_stream(spark, source, 2), out, ckpt).awaitTermination()
    got = sorted((r.session_start, r.session_end, r.n_lines) for r in spark.read.parquet(out).collect())
    want = sorted((r.session_start, r.session_end, r.n_lines) for r in run_log_sessions(spark.createDataFrame(rows, RUN_LOG_LINES_SCHEMA)).collect())
    assert got == want
    assert [n for _, _, n in got] == [3, 2, 1]


def test_a_gap_just_over_thirty_minutes_starts_a_session(spark, tmp_path):
    times = [dt.timedelta(0), dt.timedelta(minutes=30), dt.timedelta(minutes=60, microseconds=1)]
    rows = [(9, i, T0 + t, "INFO", "x", T0 + t) for i, t in enumerate(times)]
    beat = (None, None, T0 + dt.timedelta(days=3), None, None, T0 + dt.timedelta(days=3))
    source, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    _write_files(spark, [*rows, beat], source)
    S.run_sessions(S.line_stream(spark, source), out, ckpt).awaitTermination()
    assert sorted(r.n_lines for r in spark.read.parquet(out).collect()) == [1, 2]


def test_run_states_stay_right_when_the_table_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    source, table_path, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    rows = list(reversed(_rows()))[:9]
    _write_files(spark, rows, source)
    S.track_run_states(S.line_stream(spark, source, 2), table_path, ckpt).awaitTermination()
    want = {tuple(r) for r in R.run_states(R.launcher_events(spark.createDataFrame(rows, RUN_LOG_LINES_SCHEMA))).collect()}
    table = KeyedTable(spark, table_path, ["run_id"])
    assert {(r.run_id, r.app_id, r.terminal_state) for r in table.current().collect()} == want
    assert {r.batch for r in table.batches().select("batch").distinct().collect()} <= {3, 4}


def test_reports_and_lines_in_any_order_give_the_same_verdicts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 3)
    lines, bodies = _rows(), [("app_1", 1, '{"finalAppStatus": "FAILED"}'), ("app_5", 1, "<html>"), ("app_5", 3, '{"finalAppStatus": "SUCCEEDED"}'), ("app_5", 2, "{}"), ("app_2", 1, None), ("app_2", 1, None)]
    fetches = [(app, T0 + dt.timedelta(hours=h), 200, body) for app, h, body in bodies]
    want = {tuple(r) for r in R.run_verdicts(spark.createDataFrame(lines, RUN_LOG_LINES_SCHEMA), spark.createDataFrame(fetches, APP_REPORTS_RAW_SCHEMA)).collect()}
    steps = [(lines[:8], []), ([], fetches[:4]), (lines[8:] + lines[:2], []), ([], fetches[4:])]
    for name, order in (("lines first", steps), ("reports first", steps[::-1])):
        source, reports, table, stored, ckpt = (str(tmp_path / name / n) for n in ("lines", "reports", "table", "stored", "ckpt"))
        spark.createDataFrame([], RUN_LOG_LINES_SCHEMA).write.parquet(source)
        spark.createDataFrame([], APP_REPORTS_RAW_SCHEMA).write.parquet(reports)
        for new_lines, new_fetches in order:
            spark.createDataFrame(new_lines, RUN_LOG_LINES_SCHEMA).write.mode("append").parquet(source)
            spark.createDataFrame(new_fetches, APP_REPORTS_RAW_SCHEMA).write.mode("append").parquet(reports)
            S.track_verdicts_and_reports(S.line_stream(spark, source), S.report_stream(spark, reports), table, stored, ckpt).awaitTermination()
        got = KeyedTable(spark, table, ["run_id"]).current()
        assert {tuple(r) for r in got.select(R.VERDICT_COLUMNS).collect()} == want
        times = {r.run_id: r.report_fetched_at for r in got.collect()}
        assert [times[k] and times[k].hour for k in range(1, 6)] == [1, 1, None, None, 3]


def test_a_stored_report_is_parsed_once_and_ties_still_go_to_the_greater_body(spark, tmp_path):
    source, reports, table, stored, ckpt = (str(tmp_path / n) for n in ("lines", "reports", "table", "stored", "ckpt"))

    def arrive(lines, fetches):
        spark.createDataFrame(lines, RUN_LOG_LINES_SCHEMA).write.mode("append").parquet(source)
        spark.createDataFrame([(app, T0, 200, body) for app, body in fetches], APP_REPORTS_RAW_SCHEMA).write.mode("append").parquet(reports)
        S.track_verdicts_and_reports(S.line_stream(spark, source), S.report_stream(spark, reports), table, stored, ckpt).awaitTermination()
        return {r.run_id: r.final_status for r in KeyedTable(spark, table, ["run_id"]).current().collect()}

    def started(run):
        return run, 1, T0, "INFO", f"[info changed]state = RUNNING, appid = app_{run}", T0

    # Made-up reports; those of app_2 and app_3 were fetched twice at the same instant.
    failed, killed, succeeded = ('{"finalAppStatus": "%s"}' % s for s in ("FAILED", "KILLED", "SUCCEEDED"))
    # A space comes before a quotation mark, so this body is less although its status is greater.
    lesser = '{ "finalAppStatus": "UNDEFINED"}'
    arrive([started(2)], [("app_1", failed), ("app_2", killed), ("app_3", succeeded)])
    assert arrive([started(3)], [("app_2", failed), ("app_3", lesser)]) == {2: "KILLED", 3: "SUCCEEDED"}
    # Without its body, a stored report still tells its status to a run that comes later.
    first = KeyedTable(spark, stored, ["app_id"])
    kept = spark.createDataFrame(first.batches(before=1).drop("batch").collect(), first.batches(before=1).drop("batch").schema)
    first.write(kept.withColumn("body", F.when(F.col("app_id") != "app_1", F.col("body"))), 0)
    assert arrive([started(1)], []) == {1: "FAILED", 2: "KILLED", 3: "SUCCEEDED"}


def test_idle_runs_leave_the_live_table_and_late_lines_still_count(spark, tmp_path):
    def event(run, seq, day, text, delay=0):
        ts = T0 + dt.timedelta(days=day)
        return run, seq, ts, "INFO", text, ts + dt.timedelta(hours=delay)

    started, ended = "[info changed]state = RUNNING, appid = app_{}", "[state changed]state = FAILED, appid = app_{}"
    late = event(1, 1, 0, started.format("first"), 72)
    files = [
        [event(1, 2, 0, started.format(1)), event(2, 1, 0, "no launcher line")],
        [event(3, 1, 3, started.format(3)), event(2, 2, 3, "no launcher line")],
        [late, event(1, 3, 0, ended.format(1), 2)],
        [late, (4, 1, None, "INFO", started.format(4), T0)],
    ]
    source, path, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    for rows in files:
        spark.createDataFrame(rows, RUN_LOG_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        track_run_activity(S.line_stream(spark, source, 1), path, ckpt, retire_every=2).awaitTermination()
    got = {r.run_id: (r.app_id, r.terminal_state, r.idle, r.late_events) for r in run_activity(spark, path).collect()}
    assert got == {1: ("app_first", "FAILED", True, 1), 3: ("app_3", None, False, 0), 4: ("app_4", None, None, 0)}
    assert {r.run_id for r in KeyedTable(spark, path + "/live", ["run_id"]).batches().collect()} == {2, 3}


def test_each_silence_of_a_launched_run_gives_one_alarm_across_restarts(spark, tmp_path):
    started, ended = "[info changed]state = RUNNING, appid = a", "[state changed]state = KILLED, appid = a"

    def line(run, seq, hour, text="x", delay=0.0):
        ts = T0 + dt.timedelta(hours=hour)
        return run, seq, ts, "INFO", text, ts + dt.timedelta(hours=delay)

    files = [
        # Run 1 is silent from hours 0 and 7, run 2 ends, run 3 was never launched.
        [line(1, 1, 0, started), line(2, 1, 0, started), line(3, 1, 0)],
        [line(1, 2, 6.9), line(2, 2, 1, ended), line(1, 2, 6.9)],
        # A late line joins what looked like a silence of run 4; one that is too late does not count.
        [line(4, 1, 7, started), line(4, 3, 14)],
        [line(4, 2, 13, delay=2), line(1, 3, 12, delay=3)],
        [line(5, 1, 22.5)],
        [line(5, 2, 22.6)],
    ]
    source, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    for rows in files:
        spark.createDataFrame(rows, RUN_LOG_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        silent_run_alarms(S.line_stream(spark, source, 1), out, ckpt).awaitTermination()
    got = sorted((r.run_id, (r.silent_since - T0.replace(tzinfo=None)).total_seconds() / 3600, (r.alarm_at - r.silent_since).total_seconds()) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0, 21600), (1, 6.9, 21600), (4, 14, 21600)]


def test_an_alarm_comes_as_soon_as_both_spans_are_over(spark, tmp_path):
    launched, moment = "[info changed]state = RUNNING, appid = a", dt.timedelta(microseconds=1)
    times = {1: T0, 2: T0 + moment, 3: T0 + dt.timedelta(hours=8) + moment}
    source, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    spark.createDataFrame([(run, 1, t, "INFO", launched, t) for run, t in times.items()], RUN_LOG_LINES_SCHEMA).write.parquet(source)
    silent_run_alarms(S.line_stream(spark, source), out, ckpt).awaitTermination()
    assert [r.run_id for r in spark.read.parquet(out).collect()] == [1]


def _many_lines(spark, source):
    """130 lines of one run, each delivered twice, and a heartbeat."""
    rows = [(9, i, T0 + dt.timedelta(seconds=i), "ERROR" if i % 10 == 0 else "INFO", "x", T0 + dt.timedelta(seconds=i)) for i in range(130)]
    beat = (None, None, T0 + dt.timedelta(days=3), None, None, T0 + dt.timedelta(days=3))
    spark.createDataFrame([*rows, *rows, beat], RUN_LOG_LINES_SCHEMA).write.parquet(source)


def test_hourly_counts_keep_few_rows_for_many_lines(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    _many_lines(spark, source)
    S.hourly_line_counts(S.line_stream(spark, source), out, ckpt).awaitTermination()
    assert [tuple(r)[1:] for r in spark.read.parquet(out).collect()] == [(130, 1, 13)]
    assert spark.read.parquet(ckpt + "/parts/0").where("run_id = 9").count() == 3


def test_sessions_keep_few_rows_for_many_lines(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    _many_lines(spark, source)
    S.run_sessions(S.line_stream(spark, source), out, ckpt).awaitTermination()
    assert [(r.run_id, r.n_lines) for r in spark.read.parquet(out).collect()] == [(9, 130)]
    assert spark.read.parquet(ckpt + "/parts/0").where("run_id = 9").count() == 3
