"""Stored tables: late reports, appended log lines, compaction, exports.

Log lines and reports here are made up for the test.
"""

import datetime as dt
import json

from jobsight.functions.columns import normalise_table_name
from jobsight.operators import merges as M
from jobsight.operators import runs as R
from jobsight.operators.logs import line_template
from jobsight.sources.export import export_reports, export_result, read_export, read_exported_reports
from jobsight.sources.keyed_table import KeyedTable
from jobsight.sources.tables import APP_REPORTS_RAW_SCHEMA, RUN_LOG_LINES_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _fetches(spark, bodies):
    return spark.createDataFrame([(app, T0 + dt.timedelta(hours=k), 200, body) for k, (app, body) in enumerate(bodies)], APP_REPORTS_RAW_SCHEMA)


def test_a_report_that_comes_late_changes_the_stored_verdict(spark, tmp_path):
    texts = ["[info changed]state = SUBMITTED, appid = app_1", "[state changed]state = FAILED, appid = app_1"]
    lines = spark.createDataFrame([(1, k, T0, "INFO", text, T0) for k, text in enumerate(texts)], RUN_LOG_LINES_SCHEMA)
    table = KeyedTable(spark, str(tmp_path / "verdicts"), ["run_id"])
    table.write(R.verdict_state(lines, _fetches(spark, [])), 0)
    assert [r.verdict for r in table.current().collect()] == ["FAILURE"]
    late = _fetches(spark, [("app_1", '{"finalAppStatus": "SUCCEEDED"}'), ("app_9", "{}")])
    M.judge_again(table, late, late, 1)
    M.upsert_verdicts(table, lines, late, 2)
    assert [(r.app_id, r.final_status, r.verdict) for r in table.current().collect()] == [("app_1", "SUCCEEDED", "SUCCESS")]


def test_compaction_keeps_the_current_rows_and_bounds_what_is_read(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    for n in range(4):
        table.write(spark.createDataFrame([(n % 2, f"v{n}")], "k int, v string"), n)
    table.compact()
    assert table.batches().count() == 2
    table.write(spark.createDataFrame([(1, "new")], "k int, v string"), 4)
    assert sorted(map(tuple, table.current().collect())) == [(0, "v2"), (1, "new")]
    assert sorted(map(tuple, table.current(before=4).collect())) == [(0, "v2"), (1, "v3")]
    assert table.next_batch_id() == 5


def test_compacting_the_same_batches_again_loses_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    for n in range(3):
        table.write(spark.createDataFrame([(n, f"v{n}")], "k int, v string"), n)
        table.compact()
        table.compact()
    assert sorted(map(tuple, table.current().collect())) == [(0, "v0"), (1, "v1"), (2, "v2")]


def test_appending_reads_only_the_days_of_the_batch(spark, tmp_path, capsys):
    path = str(tmp_path / "log")
    days = [(1, d, T0 + dt.timedelta(days=d), "INFO", "x", T0 + dt.timedelta(days=d)) for d in range(3)] + [(2, 0, None, "INFO", "no time", T0)]
    for rows in (days[:2], days[1:], days):
        M.append_new_lines(spark, spark.createDataFrame(rows, RUN_LOG_LINES_SCHEMA), path)
    assert spark.read.parquet(path).count() == 4
    stored = M.lines_of_days(spark, path, [T0.date(), None])
    assert stored.count() == 2
    stored.explain("formatted")
    assert "PartitionFilters: [" in capsys.readouterr().out.replace("PartitionFilters: []", "")


def test_reports_are_exported_whole(spark, tmp_path):
    bodies = {"a": '{"x": 1, "x": 2,\n "y": {"z": [1.50, null]}}', 'q"\\': '{"t": "a\\nb"}', "h": '{"a": 1}<html>', "n": None, "e": "{}"}
    export_reports(_fetches(spark, bodies.items()), str(tmp_path / "r"))
    got = {r.app_id: json.loads(r.doc, object_pairs_hook=list) for r in read_exported_reports(spark, str(tmp_path / "r")).collect()}
    assert got == {k: json.loads(bodies[k], object_pairs_hook=list) for k in ("a", 'q"\\', "e")}


def test_delimited_text_reads_back_unchanged(spark, tmp_path):
    values = [" padded ", "two\nlines", "", None, 'a|"b"', "\t", "back\\slash", "ü"]
    df = spark.createDataFrame(list(enumerate(values)), "k int, v string")
    export_result(df, str(tmp_path / "x"))
    assert [r.v for r in read_export(spark, str(tmp_path / "x"), df.schema).orderBy("k").collect()] == values


def test_names_and_templates():
    assert normalise_table_name("ods . `Raw Events`") == "ods.raw events"
    assert normalise_table_name("`a`.${hivevar:T}") == "a.${hivevar:T}"


def test_templates_lose_all_surrounding_white_space(spark):
    row = spark.createDataFrame([("\t failed 12 times \r\n at x",)], "line string").select(line_template("line").alias("t")).first()
    assert row.t == "failed # times"
