"""Bucketed ordering helpers against brute-force pandas versions (made-up rows)."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsight.operators.logs import sessionize
from jobsight.operators.ordered import with_previous
from jobsight.operators.quantiles import exact_percentiles
from jobsight.plans import acceptance, acceptance_sql

from .conftest import duck_over, duck_rows, same_rows, spark_rows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def brute_sessions(points, gap_s=1800):
    out = []
    for run, grp in pd.DataFrame(points, columns=["run_id", "ts"]).groupby("run_id"):
        ts = sorted(grp["ts"])
        start = prev = ts[0]
        n = 0
        for t in ts:
            if (t - prev).total_seconds() > gap_s:
                out.append((run, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((run, start, prev, n))
    return sorted(out)


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(5)
    points = []
    for run in range(6):
        t = T0
        for _ in range(rng.randint(1, 60)):
            t = t + dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 59, 61, 120, 600]))
            points.append((run, t))
    df = spark.createDataFrame(points, "run_id bigint, ts timestamp")
    got = sorted(
        (r.run_id, r.session_start, r.session_end, r.n_lines) for r in sessionize(df).collect()
    )
    want = brute_sessions(points)

    def utc(t):
        t = pd.Timestamp(t)
        return (t.tz_convert("UTC") if t.tzinfo else t.tz_localize("UTC")).to_pydatetime()

    assert [(r, utc(s), utc(e), n) for r, s, e, n in got] == [(r, utc(s), utc(e), n) for r, s, e, n in want]


def test_with_previous_matches_lag_including_null_keys(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        key = rng.choice(["a", "b", None])
        rows.append((key, T0 + dt.timedelta(hours=rng.randint(0, 24 * 20)), i, rng.choice(["S", "F"])))
    df = spark.createDataFrame(rows, "k string, t timestamp, id bigint, v string")
    got = {r.id: r.prev for r in with_previous(df, ["k"], "t", "id", "v", "prev").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).fillna({"k": "<null>"}).sort_values(["k", "t", "id"])
    pdf["prev"] = pdf.groupby("k")["v"].shift(1)
    want = {int(i): (None if pd.isna(p) else p) for i, p in zip(pdf["id"], pdf["prev"])}
    assert got == want


def test_exact_percentiles_match_numpy_with_a_dominant_group(spark):
    rng = random.Random(12)
    rows = [("big", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [("small", float(rng.randint(0, 50))) for _ in range(7)] + [(None, 1.0), (None, 3.0), ("one", 5.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, partitions=7).collect()}
    for g in ("big", "small", None, "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        n, p50, p90 = got[g]
        assert n == len(vals)
        assert abs(p50 - np.quantile(vals, 0.5)) < 1e-9
        assert abs(p90 - np.quantile(vals, 0.9)) < 1e-9


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_percentiles_of_many_values_do_not_depend_on_the_plan(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(0, 120_000, 1, 8).select((F.col("id") % 10 == 0).cast("int").alias("g"), (F.xxhash64("id") / 2.0**40).alias("v"))
        got = {r.g: (r.n, r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
        values = df.toPandas()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    for g, own in values.groupby("g").v:
        assert got[g] == (len(own), pytest.approx(own.quantile(0.5)), pytest.approx(own.quantile(0.9)))


@pytest.mark.parametrize("job, sql", [(acceptance.hql_windows, acceptance_sql.WINDOWS_SQL), (acceptance.hql_range_window, acceptance_sql.RANGE_WINDOW_SQL)])
def test_windows_over_a_dominant_customer(spark, tmp_path, job, sql):
    rng = np.random.default_rng(4)
    n = 3_000
    orders = pd.DataFrame({"o_orderkey": np.arange(n), "o_custkey": rng.choice([1, 1, 1, 1, 1, 1, 2, None], n), "day": rng.integers(0, 900, n), "price": rng.integers(-20, 4_000, n)})
    # Customers with fewer orders than quarters, and one whose orders lie months apart.
    orders.loc[:5, "o_custkey"] = [3, 4, 4, 5, 5, 5]
    orders.loc[6:15, "o_custkey"], orders.loc[6:15, "day"] = 6, np.arange(10) * 70
    df = spark.createDataFrame(orders.astype(object).values.tolist(), "o_orderkey bigint, o_custkey bigint, day int, price int")
    date = F.when(F.col("o_orderkey") % 50 != 7, F.expr("timestamp_ntz'1995-01-01' + make_dt_interval(day)"))
    price = F.when(F.col("o_orderkey") % 40 != 3, F.col("price") * 1.5)
    df.select("o_orderkey", "o_custkey", date.alias("o_orderdate"), price.alias("o_totalprice")).toPandas().to_parquet(tmp_path / "orders.parquet", coerce_timestamps="us")
    got, want = spark_rows(job(spark, str(tmp_path))), duck_rows(duck_over(str(tmp_path)), sql)
    assert len(got) == len(want) and same_rows(got, want)
