"""A keyed table kept current by appending batches of changed rows.

Plain Parquet has no ``MERGE``. Instead each upsert writes the rows it
changes as one immutable batch folder, ``<path>/batch=<id>``, replacing
that folder if the same batch is written again (so a retried streaming
micro-batch or a re-run merge never duplicates). Readers reduce all
batches to one row per key with a ``max`` over an ordering struct --
the newest batch by default, or a domain order such as "latest fetch" --
which Spark combines map-side per key.

``compact`` writes the current rows as a new base that stands for all
batches so far. Readers then open the latest base and the batches after it,
so reads stay bounded; files are never deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.session import path_exists

BATCH = "batch"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={int(batch_id):020d}"

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Store ``changes`` as batch ``batch_id`` (idempotent per id)."""
        changes.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def _numbers(self, folder: str) -> list[int]:
        """The numbers that the sub-folders' names end in, sorted."""
        if not path_exists(self.spark, folder):
            return []
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName().removeprefix(f"{BATCH}=") for f in found]
        return sorted(int(n) for n in names if n.isdigit())

    def _base(self, before: int | None) -> int | None:
        """The latest base written to its end, of those before a batch."""
        bases = [n for n in self._numbers(f"{self.path}/_bases") if before is None or n < before]
        return next((n for n in reversed(bases) if path_exists(self.spark, f"{self.path}/_bases/{n}/_SUCCESS")), None)

    def batches(self, before: int | None = None, base_before: int | None = None) -> DataFrame:
        """The rows of the latest base and of later batches, with their ``batch`` number.

        Of the bases, only those before ``base_before`` count, by default ``before``.
        """
        stored = [n for n in self._numbers(self.path) if before is None or n < before]
        base = self._base(before if base_before is None else base_before)
        later = [self.batch_path(n) for n in stored if base is None or n > base]
        if base is None and not later:
            return self.spark.read.parquet(self.path).limit(0)
        rows = self.spark.read.option("basePath", self.path).parquet(*later) if later else None
        if base is not None:
            known = self.spark.read.parquet(f"{self.path}/_bases/{base}").withColumn(BATCH, F.lit(base))
            rows = known if rows is None else known.unionByName(rows)
        return rows

    def compact(self, order: Sequence[Column] | None = None) -> None:
        """Write the current rows as the base for all batches stored so far."""
        self.write_base(self._newest(self.uncompacted(), order))

    def uncompacted(self) -> DataFrame:
        """The rows that a new base replaces. A base for the same batches, left by an attempt that failed later, is not read."""
        return self.batches(base_before=self._numbers(self.path)[-1])

    def write_base(self, rows: DataFrame) -> None:
        """Let ``rows`` stand for all batches stored so far."""
        rows.write.mode("overwrite").parquet(f"{self.path}/_bases/{self._numbers(self.path)[-1]}")

    def next_batch_id(self) -> int:
        if not self.exists():
            return 0
        return max(self._numbers(self.path), default=-1) + 1

    def current(self, order: Sequence[Column] | None = None, before: int | None = None) -> DataFrame:
        """One row per key: the greatest by ``order`` (default: newest batch).

        ``before`` limits the view to batches with a smaller id, so a merge
        writing batch ``n`` (possibly again, after a retry) never reads it.
        """
        return self._newest(self.batches(before), order)

    def _newest(self, rows: DataFrame, order: Sequence[Column] | None) -> DataFrame:
        value_cols = [c for c in rows.columns if c not in self.keys and c != BATCH]
        order = list(order) if order is not None else []
        ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(BATCH).alias("_batch"))
        packed = rows.select(*self.keys, F.struct(ordered.alias("_order"), *value_cols).alias("_row"))
        winners = packed.groupBy(*self.keys).agg(F.max("_row").alias("_row"))
        return winners.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
