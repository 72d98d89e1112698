"""Readers for the job-history and warehouse tables.

Tables are Parquet folders or files named ``<base>/<table>.parquet``. The
job-history tables are read with fixed schemas so a producer that adds or
reorders columns cannot silently change a job's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RUN_LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("exec_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("flow_id", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("submit_user", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

APP_REPORTS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

PROJECTS_SCHEMA = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("sla_minutes", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("description", T.StringType()),
    ]
)

JOB_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SQL_SCRIPTS_SCHEMA = T.StructType(
    [
        T.StructField("script_id", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "run_log_lines": RUN_LOG_LINES_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "app_reports_raw": APP_REPORTS_RAW_SCHEMA,
    "projects": PROJECTS_SCHEMA,
    "job_files": JOB_FILES_SCHEMA,
    "sql_scripts": SQL_SCRIPTS_SCHEMA,
}

WAREHOUSE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; job-history tables get their fixed schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names=WAREHOUSE_TABLES) -> None:
    """Expose tables as temporary views so SQL jobs can name them."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
