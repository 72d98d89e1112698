"""Sinks: delimited-text export of query results, JSON export of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.operators.reports import latest_fetches


def csv_options(sep: str = "|", header: bool = True, null_value: str = "\\N") -> dict[str, str]:
    """Writer/reader options that keep NULL, empty text and separators apart.

    Values containing the separator, quotes or line breaks are quoted, with
    quotes doubled; an empty string is written as a quoted empty field and
    NULL as ``null_value``, so both survive a round trip, as does white space
    around a value. Text equal to ``null_value`` reads back as NULL: choose a
    marker that the values do not have.
    """
    return {
        "sep": sep,
        "header": str(header).lower(),
        "nullValue": null_value,
        "quote": '"',
        "escape": '"',
        "quoteAll": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def export_result(df: DataFrame, path: str, sep: str = "|", header: bool = True, null_value: str = "\\N") -> None:
    """Write a query result as delimited text files in ``path``."""
    df.write.mode("overwrite").options(**csv_options(sep, header, null_value)).csv(path)


def read_export(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "|", header: bool = True, null_value: str = "\\N"
) -> DataFrame:
    """Read an export back with the options it was written with."""
    options = csv_options(sep, header, null_value) | {"multiLine": "true"}
    return spark.read.schema(schema).options(**options).csv(path)


def export_reports(raw_reports: DataFrame, path: str) -> None:
    """Write each application's current report as one JSON document.

    Documents are JSON lines ``{"app_id": ..., "doc": {...}}`` where ``doc`` is
    the fetched body as it came, with every field, repeated ones included; only
    line breaks between its fields become blanks. Unreadable bodies are skipped.
    """
    latest = latest_fetches(raw_reports).where(~F.col("malformed"))
    # JSON strings hold no line breaks of their own, so all that there are stand between fields.
    body = F.regexp_replace("body", r"[\r\n]+", " ")
    app_id = F.regexp_extract(F.to_json(F.struct("app_id")), r"^\{(.*)\}$", 1)
    latest.select(F.concat(F.lit("{"), app_id, F.lit(',"doc":'), body, F.lit("}"))).write.mode("overwrite").text(path)


def read_exported_reports(spark: SparkSession, path: str) -> DataFrame:
    """``app_id, doc`` (JSON text) from an export folder."""
    return spark.read.schema("app_id string, doc string").json(path)
