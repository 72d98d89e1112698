"""Export jobs: a query result as delimited text, reports as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.plans.sqljob import run_sql
from jobsight.session import fresh_path
from jobsight.sources.export import export_reports, export_result, read_export, read_exported_reports
from jobsight.sources.tables import read_table, register_views

# Nations with their region and a note exercising NULL, empty text, the
# separator and quotes in exported values.
NATION_NOTES_SQL = """
SELECT n.n_nationkey, n.n_name, r.r_name,
       CASE WHEN n.n_nationkey % 2 = 0 THEN NULL
            WHEN n.n_nationkey % 3 = 0 THEN ''
            ELSE 'a|b, "c"' END AS note
FROM nation n JOIN region r ON n.n_regionkey = r.r_regionkey
"""

NATION_NOTES_CHECK_SQL = NATION_NOTES_SQL


def result_csv_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Export nations with regions as ``|``-separated text, header and ``\\N`` nulls; read back."""
    path = path or fresh_path(spark, "nation_export")
    register_views(spark, base_dir, ("nation", "region"))
    result = run_sql(spark, query=NATION_NOTES_SQL)
    export_result(result, path, sep="|", header=True, null_value="\\N")
    return read_export(spark, path, result.schema, sep="|", header=True, null_value="\\N")


def report_json_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Export current readable reports as JSON documents; read back as ``app_id, doc``."""
    path = path or fresh_path(spark, "report_export")
    export_reports(read_table(spark, base_dir, "app_reports_raw"), path)
    return read_exported_reports(spark, path)
