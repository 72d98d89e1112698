"""Functions that SQL calls by name, and joins of bucketed tables."""

import datetime as dt
import random

import pytest

from jobsight.functions.registered import register_functions
from jobsight.plans.acceptance import hql_bucketed_join
from jobsight.plans.sqljob import run_sql

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("partitions", [1, 50])
def test_weighted_means_do_not_depend_on_partitions(spark, partitions):
    rng = random.Random(1)
    rows = [(k % 3, rng.random() * 10 ** rng.randrange(9), rng.random()) for k in range(900)] + [(7, None, 1.0), (7, 2.0, None), (8, 1.0, 0.0)]
    spark.createDataFrame(rows, "g int, v double, w double").repartition(partitions).createOrReplaceTempView("weighed")
    register_functions(spark)
    got = dict(run_sql(spark, query="SELECT g, wmean(v, w) FROM weighed GROUP BY g").collect())
    for g in range(3):
        own = [(v, w) for k, v, w in rows if k == g]
        assert got[g] == pytest.approx(sum(v * w for v, w in own) / sum(w for _, w in own), rel=1e-12)
    assert got[7] is None and got[8] is None


def test_means_of_parts_combine_to_the_mean_of_the_group(spark):
    register_functions(spark)
    spark.range(1000).selectExpr("id % 2 AS g", "id % 17 AS part", "CAST(id AS DOUBLE) AS v", "CAST(id % 5 AS DOUBLE) AS w").createOrReplaceTempView("weighed")
    whole = run_sql(spark, query="SELECT g, wmean(v, w) AS m FROM weighed GROUP BY g ORDER BY g").collect()
    parts = "SELECT g, part, wmean(v, w) AS m, total(w) AS w FROM weighed GROUP BY g, part"
    merged = run_sql(spark, query=f"SELECT g, wmean(m, w) AS m FROM ({parts}) GROUP BY g ORDER BY g").collect()
    assert [r.m for r in merged] == pytest.approx([r.m for r in whole], rel=1e-12)


def test_a_pause_ends_exactly_after_its_length_and_is_not_prolonged(spark):
    register_functions(spark)
    minutes = [0, 10, 29, 30, 59, 61, 200]
    rows = [("a", T0 + dt.timedelta(minutes=m), 1, m, 1, 30) for m in minutes] + [(None, T0, 2, 1, 4, 30)]
    spark.createDataFrame(rows, "project string, ts timestamp, run_id long, seq int, n_lines long, pause_minutes int").createOrReplaceTempView("instants")
    got = run_sql(spark, query="SELECT * FROM throttle(TABLE(instants) PARTITION BY project ORDER BY ts)").collect()
    assert sorted((r.run_id, r.seq, r.n_held_back) for r in got) == [(1, 0, 2), (1, 30, 1), (1, 61, 0), (1, 200, 0), (2, 1, 3)]


def test_bucketed_tables_join_without_a_shuffle_and_can_be_loaded_again(spark, small_dir, tmp_path):
    first = hql_bucketed_join(spark, small_dir, str(tmp_path)).count()
    again = hql_bucketed_join(spark, small_dir, str(tmp_path))
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert again.count() == first > 0
    assert spark.table("order_buckets").count() == spark.read.parquet(f"{small_dir}/orders.parquet").count()


def test_statements_with_ntile_cluster_by_and_cross_join_run(spark, tmp_path):
    spark.range(10).createOrReplaceTempView("ten")
    tiles = run_sql(spark, query="SELECT id, NTILE(4) OVER (ORDER BY id) AS tile FROM ten ORDER BY id").collect()
    assert [r.tile for r in tiles] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    run_sql(spark, query=f"INSERT OVERWRITE DIRECTORY '{tmp_path}/c' USING parquet SELECT id % 3 AS k, id FROM ten CLUSTER BY k")
    files = spark.read.parquet(f"{tmp_path}/c").selectExpr("k", "_metadata.file_path AS file").distinct()
    assert files.count() == 3
    assert run_sql(spark, query="SELECT a.id FROM ten a CROSS JOIN ten b").count() == 100
