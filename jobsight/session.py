"""Session-level helpers: working folders and time-zone-free time math."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write under it, so
    it must be storage every executor can reach (HDFS, S3, ...). When it
    is not configured, ``<spark.sql.warehouse.dir>/_checkpoints`` is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # Without a checkpoint folder, use one inside the warehouse
        # directory, the other shared location a cluster configures.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder.

    Cuts lineage with data every executor can re-read after a loss (never
    executor-local storage); points the context at the session's
    ``spark.checkpoint.dir`` first when it has no checkpoint folder yet.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def written_table(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table under the shared checkpoint folder.

    Cuts lineage like :func:`reliable_checkpoint`, but later steps read only the
    columns they need, and small files are read together in few tasks.
    """
    path = fresh_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def epoch_millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to timestamp; 0 or null gives null."""
    return F.when(ms.isNotNull() & (ms != 0), F.timestamp_millis(ms.cast("long")))


def strip_ws(text: Column) -> Column:
    """Remove surrounding ASCII white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
