"""Functions written in Python that SQL jobs call by name.

:func:`register_functions` makes them known to a session:

* ``wmean(v, w)``: aggregate; the mean of ``v`` weighted by ``w``.
* ``total(x)``: aggregate; a sum whose value does not depend on the order of rows.
* ``throttle(table)``: table function; thins out a stream of notices.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf


def weighted_mean(values: pd.Series, weights: pd.Series) -> float:
    """``sum(v * w) / sum(w)`` over the rows that have both; null without any, or when the weights sum to 0.

    Groups can be taken apart: the means of a group's parts, weighted by the
    parts' weights, have the mean of the whole group as their weighted mean.
    """
    known = values.notna() & weights.notna()
    values, weights = values[known], weights[known]
    weight = math.fsum(weights)
    return math.fsum(values * weights) / weight if weight else None


def exact_total(values: pd.Series) -> float:
    """The sum of the values that are not null, rounded once; null without any."""
    known = values.dropna()
    return math.fsum(known) if len(known) else None


class Throttle:
    """One notice, then none for ``pause_minutes``, for rows ordered by ``ts``.

    A row stands for ``n_lines`` events of one instant; only its first, named by
    ``run_id`` and ``seq``, can give a notice. Returns the notices with the number
    of events held back until the next one. Held-back events do not prolong the
    pause. Only the last notice is kept in memory.
    """

    def __init__(self) -> None:
        self.notice: Row | None = None
        self.held_back = 0

    def eval(self, row: Row) -> Iterator[tuple]:
        if self.notice and row["ts"] - self.notice["ts"] < dt.timedelta(minutes=row["pause_minutes"]):
            self.held_back += row["n_lines"]
            return
        yield from self.terminate()
        self.notice, self.held_back = row, row["n_lines"] - 1

    def terminate(self) -> Iterator[tuple]:
        if self.notice:
            yield *(self.notice[c] for c in ("run_id", "seq", "ts", "project")), self.held_back


NOTICES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("project", T.StringType()),
        T.StructField("n_held_back", T.LongType()),
    ]
)


def register_functions(spark: SparkSession) -> None:
    """Let SQL on this session call the functions of this module."""
    spark.udf.register("wmean", pandas_udf(weighted_mean, "double"))
    spark.udf.register("total", pandas_udf(exact_total, "double"))
    spark.udtf.register("throttle", udtf(Throttle, returnType=NOTICES))
