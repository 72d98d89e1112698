"""A uniform shuffle of all rows into shards of exact sizes.

How many rows of every part of the input go to every shard is drawn first, from
the distribution that a uniform shuffle of all rows would give: a matrix of
hypergeometric counts. Each part then permutes its rows and deals them out by
its counts, and each shard permutes what it got. Rows move between machines
without a global sort.

Everything here is DataFrame expressions; the random numbers are hashes of a
seed and of what they are drawn for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.session import written_table

#: Parts whose counts are drawn in one row.
PARTS_PER_ROW = 256
#: Rows of a shard that are put in order together, on average.
ROWS_PER_BLOCK = 200_000
#: Trials of a draw. Each succeeds with a chance of 1/5 at least, so none does in one of 10^19 draws.
TRIALS = 200


def _let(value: Column, body) -> Column:
    """``body(value)``, with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5.0)))
    return F.when(n <= 15, F.log(F.factorial(F.least(n, F.lit(15)).cast("int")))).otherwise(series)


def _uniform(*drawn_for: Column) -> Column:
    """A number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*drawn_for), 12).cast("double") + 0.5) / 2.0**52


def hypergeometric(good: Column, rest: Column, sample: Column, *drawn_for: Column) -> Column:
    """How many of ``sample`` rows, drawn from ``good + rest``, are good.

    Rejection from a flat top with exponential tails, which covers every
    log-concave distribution once it is scaled by the chance of its mode.
    """

    def log_chance(p: Column, k: Column) -> Column:
        """But for a term that does not depend on k."""
        return -(_log_factorial(k) + _log_factorial(p["good"] - k) + _log_factorial(p["sample"] - k) + _log_factorial(p["rest"] - p["sample"] + k))

    def scaled(p: Column) -> Column:
        total = _log_factorial(p["good"]) + _log_factorial(p["rest"]) + _log_factorial(p["sample"])
        total = total + _log_factorial(p["good"] + p["rest"] - p["sample"]) - _log_factorial(p["good"] + p["rest"])
        top = log_chance(p, p["mode"])
        return F.struct(*(p[n].alias(n) for n in ("good", "rest", "sample", "mode", "low", "high")), top.alias("top"), F.exp(top + total).alias("peak"))

    def draw(p: Column) -> Column:
        width = 1 + p["peak"] / 2

        def trial(t: Column) -> Column:
            u, v, w, side = (_uniform(F.lit(k), t, *drawn_for) for k in range(4))
            y = F.when(u <= width / (1 + width), v * width / p["peak"]).otherwise((width - F.log(v)) / p["peak"])
            k = (p["mode"] + F.when(side < 0.5, -F.round(y)).otherwise(F.round(y))).cast("long")
            return F.struct(k.alias("k"), (w * F.least(F.lit(1.0), F.exp(width - p["peak"] * y))).alias("height"))

        def taken(x: Column) -> Column:
            inside = F.greatest(p["low"], F.least(p["high"], x["k"]))
            return (x["k"] == inside) & (x["height"] <= F.exp(log_chance(p, inside) - p["top"]))

        trials = F.transform(F.sequence(F.lit(1), F.lit(TRIALS)), trial)
        return F.coalesce(F.try_element_at(F.filter(trials, taken), F.lit(1))["k"], p["mode"])

    low, high = F.greatest(F.lit(0).cast("long"), sample - rest), F.least(good, sample)
    mode = F.floor((sample + 1).cast("double") * (good + 1) / (good + rest + 2)).cast("long")
    mode = F.greatest(low, F.least(high, mode))
    known = F.struct(good.alias("good"), rest.alias("rest"), sample.alias("sample"), mode.alias("mode"), low.alias("low"), high.alias("high"))
    return F.when(low == high, low).otherwise(_let(_let(known, scaled), draw))


def _dealt(capacities: Column, rows: Column, seed: Column, name: Column) -> Column:
    """How many of ``rows`` rows go to each shard, given how many each can still take."""

    def one(state: Column, place: Column) -> Column:
        room = F.element_at(capacities, place)
        n = hypergeometric(room, state["room"] - room, state["rows"], seed, name, place)
        return _let(n, lambda n: F.struct((state["room"] - room).alias("room"), (state["rows"] - n).alias("rows"), F.concat(state["counts"], F.array(n)).alias("counts")))

    total = F.aggregate(capacities, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(total.alias("room"), rows.alias("rows"), F.array().cast("array<bigint>").alias("counts"))
    return F.aggregate(F.sequence(F.lit(1), F.size(capacities)), start, one, lambda state: state["counts"])


def communication_matrix(parts: Column, capacities: Column, seed: Column) -> Column:
    """An array of name and counts for an array of parts with name and n; each part takes from what the earlier ones left."""

    def one(state: Column, part: Column) -> Column:
        counts = _dealt(state["left"], part["n"], seed, part["name"])
        return _let(
            counts,
            lambda c: F.struct(
                F.zip_with(state["left"], c, lambda a, b: a - b).alias("left"),
                F.concat(state["out"], F.array(F.struct(part["name"].alias("name"), c.alias("counts")))).alias("out"),
            ),
        )

    start = F.struct(capacities.alias("left"), F.array().cast("array<struct<name: bigint, counts: array<bigint>>>").alias("out"))
    return F.aggregate(parts, start, one, lambda state: state["out"])


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with shard (from 0) and slot, its place there, gapless from 0.

    Every assignment of rows to places is equally likely, and the sizes of any
    two shards differ by one row at most; the first shards are the larger ones.
    Values play no part, so nulls, repeated rows and frequent values are like
    any others. Columns named shard or slot are replaced. An empty table gives
    an empty one.

    The permuted rows are written to the checkpoint folder once, so that a lost
    executor cannot lead to other random numbers, and shuffled once.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    own = rows.select(F.struct(*columns).alias("row"), F.rand(seed).alias("first"), F.rand(seed + 1).alias("second"))
    # The rank within a part comes from the sorted partition itself: no exchange is needed.
    place = F.monotonically_increasing_id()
    own = own.sortWithinPartitions("first").withColumn("place", place)
    own = written_table(own.select("row", "second", F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1).alias("rank")))

    # Rows of the matrix are drawn in two steps: for sets of parts, then for the parts of each set.
    parts = own.groupBy("part").agg(F.count("*").alias("n")).withColumn("set", F.floor(F.col("part") / PARTS_PER_ROW))
    sets = parts.groupBy("set").agg(F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct(F.col("part").alias("name"), "n"))).alias("parts"))
    total = own.count()
    whole = sets.agg(F.array_sort(F.collect_list(F.struct(F.col("set").alias("name"), "n"))).alias("sets"))
    capacities = F.array(*(F.lit((total + shards - 1 - k) // shards).cast("long") for k in range(shards)))
    by_set = whole.select(F.explode(communication_matrix(F.col("sets"), capacities, F.lit(2 * seed))).alias("m")).select(F.col("m.name").alias("set"), "m.counts")
    matrix = sets.join(by_set, "set").select(F.explode(communication_matrix(F.col("parts"), F.col("counts"), F.lit(2 * seed + 1))).alias("m"))
    matrix = matrix.select(F.col("m.name").alias("part"), "m.counts")

    # The first rows of a permuted part go to shard 0, the next ones to shard 1, and so on.
    ends = F.aggregate("counts", F.array(F.lit(0).cast("long")), lambda out, n: F.concat(out, F.array(F.element_at(out, -1) + n)))
    # The matrix has a row for each part; sending it everywhere spares the rows a shuffle.
    dealt = own.join(F.broadcast(matrix.select("part", F.slice(ends, 2, shards).alias("ends"))), "part")
    dealt = dealt.select("row", "second", "part", "rank", F.size(F.filter("ends", lambda end: end <= F.col("rank"))).alias("shard"))

    # A shard's rows are ordered by their second random number, block by block.
    blocks = max(1, total // (shards * ROWS_PER_BLOCK))
    dealt = dealt.withColumn("block", F.floor(F.col("second") * blocks).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("second", "part", "rank")) - 1
    return dealt.withColumn("within", within).join(starts, ["shard", "block"]).select("row.*", "shard", (F.col("start") + F.col("within")).alias("slot"))
