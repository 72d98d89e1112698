"""Model-backed jobs on made-up runs whose outcomes follow known rules."""

import datetime as dt
import random

import pandas as pd

from jobsight.operators import models as MD
from jobsight.sources.tables import APP_REPORTS_RAW_SCHEMA, JOB_RUNS_SCHEMA, PROJECTS_SCHEMA, RUN_LOG_LINES_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_failure_risk_learns_a_clear_signal(spark):
    rng = random.Random(3)
    runs, verdicts = [], []
    for i in range(1200):
        project = rng.choice(["flaky", "steady", "mixed"])
        p_fail = {"flaky": 0.85, "steady": 0.05, "mixed": 0.4}[project]
        runs.append((i, i, 1, project, "f", f"job_{i % 7}", 0, "spark", None, "u", T0 + dt.timedelta(minutes=30 * i), None))
        verdicts.append((i, "FAILURE" if rng.random() < p_fail else "SUCCESS"))
    job_runs = spark.createDataFrame(runs, JOB_RUNS_SCHEMA)
    projects = spark.createDataFrame([(1, "p", "o", 60, T0, None)], PROJECTS_SCHEMA)
    scored = MD.failure_risk(job_runs, projects, spark.createDataFrame(verdicts, "run_id bigint, verdict string"))
    assert scored.count() == 1200
    assert MD.held_out_auc(scored) > 0.8


def test_duration_forecast_matches_brute_force(spark):
    rng = random.Random(4)
    runs, lines = [], []
    for i in range(60):
        job = f"job_{i % 3}"
        start = T0 + dt.timedelta(hours=7 * i)
        runs.append((i, i, 1, "p", "f", job, 0, "spark", None, "u", start, None))
        seconds = rng.randint(60, 3600)
        lines.append((i, 0, start, "INFO", "begin", start))
        lines.append((i, 1, start + dt.timedelta(seconds=seconds), "INFO", "end", start))
    job_runs = spark.createDataFrame(runs, JOB_RUNS_SCHEMA)
    got = {r.job_id: (r.n_runs, r.forecast_s, r.threshold_s) for r in MD.run_duration_forecast(spark.createDataFrame(lines, RUN_LOG_LINES_SCHEMA), job_runs).collect()}
    pdf = pd.DataFrame(
        [(r[5], r[10], (lines[2 * i + 1][2] - lines[2 * i][2]).total_seconds()) for i, r in enumerate(runs)],
        columns=["job", "at", "s"],
    )
    for job, grp in pdf.groupby("job"):
        age = (grp["at"].max() - grp["at"]).dt.total_seconds() / 86400
        w = 0.5 ** (age / MD.HALF_LIFE_DAYS)
        mean = (w * grp["s"]).sum() / w.sum()
        sd = (((w * grp["s"] ** 2).sum() / w.sum()) - mean**2) ** 0.5
        n, forecast, threshold = got[job]
        assert n == len(grp)
        assert abs(forecast - mean) < 1e-6 * mean
        assert abs(threshold - (mean + 3 * sd)) < 1e-6 * threshold


def test_identical_diagnostics_share_a_cluster(spark):
    texts = [
        "java.lang.OutOfMemoryError: Java heap space",
        "Container killed by YARN for exceeding memory limits. 12 GB of 11 GB used",
        "Application killed by user ops",
        "Job aborted due to stage failure: Task 3 in stage 7.0 failed 4 times",
    ]
    rows = []
    for i in range(80):
        body = '{"finalAppStatus": "FAILED", "diagnosticsInfo": "%s"}' % texts[i % 4].replace("12", str(10 + i))
        rows.append((f"app_{i}", T0, 200, body))
    rows.append(("app_ok", T0, 200, '{"finalAppStatus": "SUCCEEDED", "diagnosticsInfo": ""}'))
    out = MD.diagnostics_clusters(spark.createDataFrame(rows, APP_REPORTS_RAW_SCHEMA), k=4).collect()
    assert len(out) == 80
    by_text = {}
    for r in out:
        by_text.setdefault(int(r.app_id.split("_")[1]) % 4, set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_text.values())
    assert len({next(iter(c)) for c in by_text.values()}) == 4
