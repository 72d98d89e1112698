"""Jobs whose results are estimates or samples, checked against their error bounds."""

import glob
from functools import reduce
import math
import os

import pytest
from pyspark.sql import functions as F

from jobsight.plans import acceptance as P
from jobsight.plans import history as H

from .conftest import duck_over


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_approx_distinct_apps_within_five_percent(spark, folder):
    got = {(r.queue, r.day): (r.apps, r.users) for r in H.approx_distinct_apps(spark, folder).collect()}
    exact = duck_over(folder).execute(
        """
        WITH f AS (SELECT app_id, body FROM app_reports_raw
                   WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
        p AS (SELECT app_id, json_extract_string(body, '$.queue') AS queue, json_extract_string(body, '$.user') AS usr,
                     TRY_CAST(json_extract_string(body, '$.startedTime') AS BIGINT) AS st FROM f)
        SELECT queue, CAST(make_timestamp(st * 1000) AS DATE), count(DISTINCT app_id), count(DISTINCT usr)
        FROM p WHERE queue IS NOT NULL AND st > 0 GROUP BY 1, 2"""
    ).fetchall()
    assert set(got) == {(q, d) for q, d, _, _ in exact}
    for q, d, apps, users in exact:
        g_apps, g_users = got[(q, d)]
        assert abs(g_apps - apps) <= 0.05 * apps
        assert abs(g_users - users) <= 0.05 * max(users, 1)


def test_duration_quantiles_rank_error_within_one_percent(spark, folder):
    est = {r.project: r for r in H.approx_duration_quantiles(spark, folder).collect()}
    exact = duck_over(folder).execute(
        """
        WITH d AS (SELECT run_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS s
                   FROM (SELECT DISTINCT run_id, seq, ts FROM run_log_lines) GROUP BY run_id),
        jr AS (SELECT DISTINCT run_id, project FROM job_runs)
        SELECT jr.project, list(d.s ORDER BY d.s) FROM d LEFT JOIN jr USING (run_id) WHERE d.s IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(est) == len(exact)
    for project, values in exact:
        row = est[project]
        n = len(values)
        assert row.n_runs == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1


def test_sample_is_reproducible_and_within_bounds(spark, folder):
    a = H.run_sample_by_project(spark, folder, seed=1)
    b = H.run_sample_by_project(spark, folder, seed=1)
    assert sorted(r.run_id for r in a.collect()) == sorted(r.run_id for r in b.collect())
    assert a.count() == a.select("run_id").distinct().count()
    runs = spark.read.parquet(os.path.join(folder, "job_runs.parquet")).dropDuplicates(["run_id"])
    joined = a.alias("a").join(runs.alias("r"), "run_id")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}")) for c in a.columns if c != "run_id"]
    assert joined.count() == a.count()
    assert joined.where(~reduce(lambda x, y: x & y, same)).count() == 0
    sizes = {r.project: r["count"] for r in a.groupBy("project").count().collect()}
    for r in runs.groupBy("project").count().collect():
        n = r["count"]
        assert abs(sizes.get(r.project, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_frequent_templates_meet_thresholds(spark, folder):
    got = {(r.day, r.template): r.n_lines for r in H.frequent_error_templates(spark, folder).collect()}
    exact = duck_over(folder).execute(
        r"""
        WITH d AS (SELECT DISTINCT run_id, seq, ts, level, line FROM run_log_lines
                   WHERE level IN ('WARN', 'ERROR') AND line IS NOT NULL AND ts IS NOT NULL),
        t AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
                regexp_replace(regexp_replace(regexp_replace(split_part(line, chr(10), 1),
                  'application_\d+_\d+', '<app>', 'g'), '\d+', '#', 'g'), '^\s+|\s+$', '', 'g') AS template FROM d)
        SELECT day, template, count(*), sum(count(*)) OVER (PARTITION BY day) FROM t GROUP BY 1, 2"""
    ).fetchall()
    for day, template, n, total in exact:
        if n >= 0.01 * total:
            assert (day, template) in got
            assert abs(got[(day, template)] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert (day, template) not in got


def test_distribute_sort_files_are_clustered_and_sorted(spark, folder, tmp_path):
    location = str(tmp_path / "out")
    rows = P.hql_distribute_sort(spark, folder, location)
    assert rows.count() == spark.read.parquet(os.path.join(folder, "lineitem.parquet")).count()
    seen = {}
    for path in glob.glob(os.path.join(location, "*.parquet")):
        keys = [(r.l_orderkey, r.l_linenumber) for r in spark.read.parquet(path).collect()]
        order = [k for k, _ in keys]
        blocks = [k for i, k in enumerate(order) if i == 0 or order[i - 1] != k]
        assert len(blocks) == len(set(blocks))
        assert keys == sorted(keys, key=lambda x: (x[0] is not None, x[0], x[1] is not None, x[1]))
        for k in set(order):
            assert seen.setdefault(k, path) == path


def test_redacted_log_has_no_password(spark, folder, tmp_path):
    out = str(tmp_path / "redacted")
    leaks = H.credential_leak_scan(spark, folder, out)
    lines = spark.read.parquet(os.path.join(folder, "run_log_lines.parquet"))
    secrets = [
        r.v
        for r in lines.select(F.explode(F.regexp_extract_all("line", F.lit(r"-p, ([^,\]]+)"), 1)).alias("v"))
        .where(F.col("v") != "DUMMY")
        .distinct()
        .collect()
    ]
    assert secrets, "expected the tables to contain printed passwords"
    written = spark.read.parquet(out)
    for s in secrets[:50]:
        assert written.where(F.col("line").contains(s)).count() == 0
        assert leaks.where(F.col("redacted").contains(s)).count() == 0
    assert leaks.count() == lines.where(F.col("line").rlike(r"-p, (?!DUMMY(?:[,\]]|$))[^,\]]+")).select("run_id", "seq").distinct().count()
