"""Plan properties: no Python in run-history plans, pruning through variables,
and results independent of input order and partitioning."""

import os

from pyspark.sql import functions as F

from jobsight.operators import reports as RP
from jobsight.operators import runs as R
from jobsight.plans.sqljob import run_sql

from .conftest import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_history_plans_stay_in_the_jvm(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "run_log_lines.parquet"))
    raw = spark.read.parquet(os.path.join(small_dir, "app_reports_raw.parquet"))
    for df in (
        R.launcher_events(lines),
        R.run_app_ids(R.launcher_events(lines)),
        R.run_terminal_states(R.launcher_rows(lines)),
        R.run_verdicts(lines, raw),
        R.run_verdicts(lines, raw, strict=True),
        R.run_diagnostics(lines, raw),
        RP.report_table(raw),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "run_log_lines.parquet"))
    plan = _plan(R.run_terminal_states(R.launcher_rows(lines)))
    assert "ReadSchema: struct<run_id:bigint,seq:int,line:string>" in plan


def test_variable_in_partition_filter_still_prunes(spark, small_dir, tmp_path):
    path = str(tmp_path / "orders_by_status")
    spark.read.parquet(os.path.join(small_dir, "orders.parquet")).write.partitionBy("o_orderstatus").parquet(path)
    spark.read.parquet(path).createOrReplaceTempView("orders_by_status")
    df = run_sql(spark, query="SELECT count(*) AS n FROM orders_by_status WHERE o_orderstatus = '${s}'", variables={"s": "F"})
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(o_orderstatus" in plan and "(o_orderstatus#" in plan and "= F)" in plan


def test_verdicts_do_not_depend_on_order_or_partitioning(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "run_log_lines.parquet"))
    raw = spark.read.parquet(os.path.join(small_dir, "app_reports_raw.parquet"))
    shuffled = lines.repartition(13, F.rand(seed=3)).orderBy(F.rand(seed=4))
    doubled = lines.unionByName(lines.sample(fraction=0.3, seed=5))
    base = spark_rows(R.run_verdicts(lines, raw))
    assert spark_rows(R.run_verdicts(shuffled, raw.repartition(5))) == base
    assert spark_rows(R.run_verdicts(doubled, raw)) == base
    assert spark_rows(R.run_app_ids(R.launcher_events(doubled))) == spark_rows(R.run_app_ids(R.launcher_events(lines)))
    assert spark_rows(R.run_diagnostics(shuffled, raw)) == spark_rows(R.run_diagnostics(lines, raw))
