"""How verdicts change as evidence arrives, on made-up lines and reports."""

import datetime as dt
import json

import pytest

from jobsight.operators.outcomes import failure_signals, verdict_history
from jobsight.operators.reports import queue_concurrency_peaks

LINES = "run_id long, seq int, ts timestamp, level string, line string, received_at timestamp"
REPORTS = "app_id string, fetched_at timestamp, http_status int, body string"


def at(minute):
    return dt.datetime(2026, 1, 5, 23, 0) + dt.timedelta(minutes=minute)


def event(run, seq, minute, kind, state, app="application_1_1"):
    return (run, seq, at(minute), "INFO", f"[{kind} changed]state = {state}, appid = {app}", at(minute))


def fetch(minute, status, app="application_1_1"):
    return (app, at(minute), 200, json.dumps({"finalAppStatus": status}))


@pytest.fixture
def history(spark):
    def rows(lines, reports):
        found = verdict_history(spark.createDataFrame(lines, LINES), spark.createDataFrame(reports, REPORTS))
        return [((r.valid_from - at(0)).seconds // 60, r.valid_to and (r.valid_to - at(0)).seconds // 60, r.verdict) for r in found.orderBy("valid_from").collect()]

    return rows


def test_reports_before_and_after_the_end_change_the_verdict(history):
    lines = [event(1, 1, 1, "info", "RUNNING"), event(1, 2, 5, "state", "FAILED")] * 2
    assert history(lines, []) == [(1, 5, "PENDING"), (5, None, "FAILURE")]
    assert history(lines, [fetch(3, "SUCCEEDED")]) == [(1, 5, "PENDING"), (5, None, "SUCCESS")]
    reports = [fetch(5, "UNDEFINED"), fetch(7, "SUCCEEDED"), fetch(8, "SUCCEEDED"), fetch(9, "FAILED")]
    assert history(lines, reports) == [(1, 5, "PENDING"), (5, 7, "FAILURE"), (7, 9, "SUCCESS"), (9, None, "FAILURE")]


def test_a_late_line_changes_the_application_or_the_end(history):
    lines = [event(1, 4, 1, "state", "FAILED"), event(1, 3, 2, "info", "RUNNING"), event(1, 2, 6, "info", "RUNNING", "application_1_2"), event(1, 1, 8, "state", "FINISHED")]
    assert history(lines, [fetch(0, "SUCCEEDED")]) == [(1, 2, "FAILURE"), (2, 6, "SUCCESS"), (6, 8, "FAILURE"), (8, None, "SUCCESS")]


def test_no_run_failed(spark):
    lines = [event(1, 1, 1, "state", "FINISHED"), (1, 2, None, "WARN", " slow 12\nmore", at(2)), (1, 3, None, "WARN", None, at(2))]
    found = failure_signals(spark.createDataFrame(lines, LINES), spark.createDataFrame([], REPORTS)).collect()
    assert [tuple(r) for r in found] == [("slow #", 0, 1, 0.0, None)]


def test_peaks_of_a_queue_around_midnight(spark):
    def app(name, begin, end, mb):
        body = {"queue": "q", "startedTime": int(at(begin).timestamp() * 1000), "finishedTime": end and int(at(end).timestamp() * 1000), "allocatedMB": mb}
        return (name, at(200), 200, json.dumps(body))

    reports = [app("a", 0, 90, 5), app("b", 10, 20, None), app("c", 20, 30, 1), app("d", 100, 0, 9), app("e", 50, 50, 99)]
    found = queue_concurrency_peaks(spark.createDataFrame(reports, REPORTS)).orderBy("day").collect()
    assert [(r.day.day, r.peak_apps, r.peak_mb, r.peak_at) for r in found] == [(5, 2, 6, at(20)), (6, 1, 9, at(100))]
