"""Model-backed jobs: failure risk at submission, diagnostics clusters, duration forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.operators import models as MD
from jobsight.operators import runs as R
from jobsight.sources.tables import read_table


def failure_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure probability of Spark runs, learned from earlier runs (strict verdicts)."""
    lines = read_table(spark, base_dir, "run_log_lines")
    reports = read_table(spark, base_dir, "app_reports_raw")
    verdicts = R.run_verdicts(lines, reports, strict=True)
    return MD.failure_risk(read_table(spark, base_dir, "job_runs"), read_table(spark, base_dir, "projects"), verdicts)


def diagnostics_clusters(spark: SparkSession, base_dir: str, k: int = MD.DEFAULT_CLUSTERS) -> DataFrame:
    """Failure diagnostics grouped into clusters of similar causes."""
    return MD.diagnostics_clusters(read_table(spark, base_dir, "app_reports_raw"), k)


def run_duration_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-run duration forecast and alert threshold per job."""
    return MD.run_duration_forecast(read_table(spark, base_dir, "run_log_lines"), read_table(spark, base_dir, "job_runs"))
