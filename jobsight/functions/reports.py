"""Column expressions for application reports fetched from the cluster.

A report body is the JSON the history service returns for one
application. Bodies can be empty, HTML error pages or cut off; such rows
are kept and flagged ``malformed`` rather than failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.session import epoch_millis_to_ts

# Report fields the jobs read, with their JSON names.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("appId", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("appState", T.StringType()),
        T.StructField("finalAppStatus", T.StringType()),
        T.StructField("diagnosticsInfo", T.StringType()),
        T.StructField("submittedTime", T.LongType()),
        T.StructField("startedTime", T.LongType()),
        T.StructField("finishedTime", T.LongType()),
        T.StructField("elapsedTime", T.LongType()),
        T.StructField("allocatedMB", T.LongType()),
        T.StructField("allocatedVCores", T.LongType()),
    ]
)

SUCCEEDED = "SUCCEEDED"


def is_json_object(body: Column) -> Column:
    """True when the body is one JSON object and nothing else; ``{}`` counts."""
    # The first test stops at the end of the object. Text after it, even one that closes
    # the list of the second test, leaves that list without its last element.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))


def parse_report(body: Column) -> Column:
    """The body as a ``REPORT_SCHEMA`` struct; null unless a JSON object."""
    return F.when(is_json_object(body), F.from_json(body, REPORT_SCHEMA))


def typed_report_columns(parsed: Column) -> list[Column]:
    """Typed report columns from a parsed struct (nulls when it is null)."""
    return [
        parsed["appState"].alias("app_state"),
        parsed["finalAppStatus"].alias("final_status"),
        parsed["diagnosticsInfo"].alias("diagnostics"),
        parsed["name"].alias("name"),
        parsed["queue"].alias("queue"),
        parsed["type"].alias("app_type"),
        epoch_millis_to_ts(parsed["startedTime"]).alias("started_at"),
        epoch_millis_to_ts(parsed["finishedTime"]).alias("finished_at"),
        parsed["allocatedMB"].alias("allocated_mb"),
    ]
