"""Jobs over deployed job files and stored SQL scripts."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.operators import jobs as J
from jobsight.operators.analytics import DEFAULT_AS_OF
from jobsight.session import fresh_path
from jobsight.sources.tables import read_table


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "job_files")


def _scripts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sql_scripts")


def job_file_ingest(
    spark: SparkSession, base_dir: str, out_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Parse job files into typed definitions; write valid ones and quarantine the rest.

    Both tables hold the parsed columns only, never a password value.
    Returns every definition (valid or not) with its ``valid`` flag and
    ``error`` reason.
    """
    out_path = out_path or fresh_path(spark, "job_definitions")
    quarantine_path = quarantine_path or fresh_path(spark, "job_definitions_quarantine")
    # Parse once for both outputs (the parse is the costly step).
    defs = J.job_definitions(_files(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        defs.where(F.col("valid")).write.mode("overwrite").parquet(out_path)
        defs.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
    finally:
        defs.unpersist()
    return spark.read.parquet(out_path).unionByName(spark.read.parquet(quarantine_path))


def job_config_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configuration faults of deployed job files."""
    return J.config_findings(_files(spark, base_dir), _scripts(spark, base_dir))


def job_settings_effective(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective session settings of each Hive job."""
    return J.effective_job_settings(J.job_definitions(_files(spark, base_dir)))


def job_variable_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid Hive job's SQL with variables expanded, or its error."""
    return J.job_variable_expansion(J.job_definitions(_files(spark, base_dir)), _scripts(spark, base_dir))


def script_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements of every stored script."""
    return J.script_statements(_scripts(spark, base_dir))


def script_table_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables read and written by each script statement."""
    return J.script_table_refs(_scripts(spark, base_dir))


def table_lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table's direct and indirect upstream tables with shortest depth."""
    return J.lineage_closure(J.lineage_edges(J.script_table_refs(_scripts(spark, base_dir))))


def script_variable_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variable references per script and whether its job files define them."""
    return J.script_variable_refs(_scripts(spark, base_dir), J.job_definitions(_files(spark, base_dir)))


def deployed_jobs_preflight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing scripts, undefined variables and unwritten tables of deployed Hive jobs."""
    return J.preflight_problems(J.job_definitions(_files(spark, base_dir)), _scripts(spark, base_dir))


def table_freshness(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """When each table was last loaded successfully, and the failed loads since."""
    runs, lines = (read_table(spark, base_dir, name) for name in ("job_runs", "run_log_lines"))
    return J.table_freshness(J.job_definitions(_files(spark, base_dir)), _scripts(spark, base_dir), runs, lines, as_of)
