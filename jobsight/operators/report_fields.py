"""Which fields application reports carry, whatever their nesting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.reports import is_json_object
from jobsight.plans.sqljob import run_sql
from jobsight.session import reliable_checkpoint


def _type(value: Column) -> Column:
    """The JSON type of a variant value."""
    schema = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "list")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def _fields(value: Column, prefix: Column) -> Column:
    """An object's fields as an array of (path, value); null for other values."""
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.transform(fields, lambda f: F.struct(F.concat(prefix, f["key"]).alias("path"), f["value"].alias("value")))


def _parts(node: Column) -> Column:
    """The fields or elements directly inside a node, none for a plain value."""
    value, path = node["value"], node["path"]
    elements = F.try_variant_get(value, "$", "array<variant>")
    elements = F.transform(elements, lambda v: F.struct(F.concat(path, F.lit("[]")).alias("path"), v.alias("value")))
    return F.coalesce(_fields(value, F.concat(path, F.lit("."))), elements, F.array())


def report_fields(raw_reports: DataFrame) -> DataFrame:
    """``path, type, n_fetches, first_seen, last_seen`` of every field of readable reports.

    A path joins the names from the top by dots; elements of a list have the
    list's path with ``[]`` behind. Types are string, number, boolean, object, list
    and null. Repeated fetches count once, as does a field that occurs several times
    in one. Of fields that an object repeats, the last counts.

    Reports are taken apart level by level, and only those with deeper levels go on.
    Few different sets of fields occur, so fetches are counted per set.
    """
    spark = raw_reports.sparkSession
    raw_reports.where(is_json_object(F.col("body"))).createOrReplaceTempView("readable_reports")
    parsed = run_sql(
        spark,
        query="SELECT fetched_at, MD5(TO_JSON(STRUCT(app_id, fetched_at, body))) AS fetch, TRY_PARSE_JSON(body) AS report FROM readable_reports",
        settings={"spark.sql.variant.allowDuplicateKeys": "true"},
    )
    nodes = _fields(F.col("report"), F.lit(""))
    rows = parsed.where("report IS NOT NULL").select("fetch", "fetched_at", F.array().cast("array<struct<path:string,type:string>>").alias("fields"), nodes.alias("nodes"))
    done = []
    while True:
        seen = F.transform("nodes", lambda n: F.struct(n["path"].alias("path"), _type(n["value"]).alias("type")))
        deeper = F.flatten(F.transform("nodes", _parts))
        rows = reliable_checkpoint(rows.select("fetch", "fetched_at", F.array_union("fields", seen).alias("fields"), deeper.alias("nodes")))
        done.append(rows.where(F.size("nodes") == 0).select("fetch", "fetched_at", F.array_sort("fields").alias("fields")))
        rows = rows.where(F.size("nodes") > 0)
        if rows.isEmpty():
            break
    fetches = reduce(DataFrame.unionByName, done).withColumn("field_set", F.md5(F.to_json("fields")))
    sets = fetches.groupBy("field_set").agg(F.any_value("fields").alias("fields"))
    counts = fetches.select("field_set", "fetch", "fetched_at").distinct().groupBy("field_set")
    counts = counts.agg(F.count("*").alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    found = counts.join(sets, "field_set").select("n", "first", "last", F.explode("fields").alias("f"))
    return found.groupBy("f.path", "f.type").agg(F.sum("n").alias("n_fetches"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
