"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codes is a cell, and
every vector lies in the cell of its nearest codes. A vector then visits the
cells nearest to it, in the order of a multi-sequence traversal, and is compared
there with all that lie in them. How many cells it visits is measured first: so
many that pairs which are just similar enough meet as often as asked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.components import connected_components
from jobsight.session import reliable_checkpoint

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
#: Vectors in a cell, on average, and codes in a codebook, at most.
PER_CELL, MOST_CODES = 100, 1_000
#: Vectors of a cell, and visitors, that are compared in one task.
TILE, VISITORS = 4_000, 16_000


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (codes * codes).sum(1) - 2 * x @ codes.T + (x * x).sum(1, keepdims=True)


def fit_codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres of ``size`` clusters, by k-means."""
    codes = x[rng.choice(len(x), size, replace=False)]
    for _ in range(rounds):
        near = _distances(x, codes).argmin(1)
        for k in np.unique(near):
            codes[k] = x[near == k].mean(0)
    return codes


@dataclass
class MultiIndex:
    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def cells(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The cells nearest to each unit vector, nearest first."""
        half, out = x.shape[1] // 2, []
        for part in np.array_split(x, len(x) // 2_000 + 1):
            a, b = _distances(part[:, :half], self.left), _distances(part[:, half:], self.right)
            by_a, by_b = a.argsort(1, kind="stable"), b.argsort(1, kind="stable")
            # The cell of the i-th and j-th nearest codes comes after i * j others at least.
            i, j = (k.ravel() for k in np.indices((min(visits, a.shape[1]), min(visits, b.shape[1]))))
            i, j = i[(i + 1) * (j + 1) <= visits], j[(i + 1) * (j + 1) <= visits]
            sums = np.take_along_axis(a, by_a, 1)[:, i] + np.take_along_axis(b, by_b, 1)[:, j]
            first = sums.argsort(1, kind="stable")[:, :visits]
            out.append(np.take_along_axis(by_a[:, i] * len(self.right) + by_b[:, j], first, 1))
        return np.concatenate(out)


def fit_index(sample: np.ndarray, total: int, cosine: float, recall: float) -> MultiIndex:
    """Codebooks for ``total`` vectors, and the visits that ``recall`` takes at a similarity of ``cosine``."""
    rng, half = np.random.default_rng(0), sample.shape[1] // 2
    size = int(max(1, min(MOST_CODES, len(sample), (total / PER_CELL) ** 0.5)))
    index = MultiIndex(fit_codebook(sample[:, :half], size, rng), fit_codebook(sample[:, half:], size, rng))
    # Each vector gets a partner that is just similar enough, in a random direction.
    x = sample[: 2_000]
    away = rng.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    partner = cosine * x + (1 - cosine**2) ** 0.5 * away / np.maximum(1e-12, np.linalg.norm(away, axis=1, keepdims=True))
    visits = 1
    while True:
        a, b = index.cells(x, visits), index.cells(partner, visits)
        met = (a == b[:, :1]).any(1) | (b == a[:, :1]).any(1)
        if met.mean() >= recall or visits >= size * size:
            index.visits = min(visits, size * size)
            return index
        visits = visits + visits // 2 + 1


def _unit(values: pa.Array, kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(values.to_pylist()), kind).astype(np.float64).reshape(len(values), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(cosine: float, kind: str):
    def compare(key: tuple, group: pa.Table) -> pa.Table:
        """Counts of links, and links that connect all vectors which linked ones connect."""
        visitor = group["visitor"].to_numpy(zero_copy_only=False)
        ids, copies, own = (group[c].to_numpy() for c in ("id", "copies", "cell"))
        here, there = np.flatnonzero(~visitor), np.flatnonzero(visitor)
        out: list[tuple[int, int, int | None]] = []
        if len(here) and len(there):
            x = _unit(group["data"].combine_chunks(), kind)
            visited = np.stack(group["visited"].combine_chunks().take(pa.array(here)).to_numpy(zero_copy_only=False))
            links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for some in np.array_split(there, len(there) // 1_000 + 1):
                near = (x[some] @ x[here].T >= cosine) & (ids[some, None] != ids[here])
                # A pair that meets in the cells of both counts only where the smaller id visits.
                twice = np.zeros(near.shape, bool)
                for cell in np.unique(own[some[near.any(1)]]):
                    twice[own[some] == cell] = (visited == cell).any(1)
                once = near & (~twice | (ids[some, None] < ids[here]))
                links[some] += once @ copies[here]
                links[here] += copies[some] @ once
                for k, row in zip(some, near):
                    if row.any():
                        groups, first = np.unique(label[here[row]], return_index=True)
                        for other, at in zip(groups, here[row][first]):
                            if other != label[k]:
                                out.append((ids[k], 0, ids[at]))
                                label[label == other] = label[k]
            out += [(ids[k], links[k], None) for k in np.flatnonzero(links)]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("id", "links", "other"), zip(*out) if out else [[]] * 3)})

    return compare


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.97) -> DataFrame:
    """Groups of vectors whose cosine is ``cosine`` or more, computed in double precision.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (an array of float or
    double); other columns are ignored. Returns for each row vec_id, n_links (the
    other vectors linked with it directly), component_id (the smallest vec_id
    that links reach) and kept (true for that vector alone).

    Vectors that are null, zero, empty or hold a null or a non-finite component
    are linked with nothing, and only vectors of equal length with each other.
    Equal vectors are compared once and counted as often as they occur. A row
    without vec_id is counted too, but has no component and is kept.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, alike, width = [], [], []
            for vector in batch["embedding"]:
                x = np.array(vector.as_py() or [], kind) + 0.0 if vector.is_valid and None not in vector.as_py() else np.zeros(0)
                fit = len(x) > 0 and np.isfinite(x).all() and x.any()
                data.append(x.tobytes() if fit else None)
                alike.append(hashlib.blake2b(data[-1], digest_size=16).digest() if fit else None)
                width.append(len(x))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(alike, pa.binary()), pa.array(width, pa.int32()), pa.array(data, pa.binary())], ["vec_id", "alike", "width", "data"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    rows = reliable_checkpoint(rows.mapInArrow(prepare, "vec_id long, alike binary, width int, data binary"))
    usable = rows.where("alike is not null")
    classes = reliable_checkpoint(usable.groupBy("alike", "width").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("data").alias("data")))
    found = []
    for width, total in classes.where("id is not null").groupBy("width").count().collect():
        own = classes.where((F.col("width") == width) & F.col("id").isNotNull()).select("id", "copies", "data")
        found.append(_links(own, total, cosine, recall, kind))
    links = found[0] if found else rows.sparkSession.createDataFrame([], "id long, links long, other long")
    for more in found[1:]:
        links = links.union(more)
    links = reliable_checkpoint(links)

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    known = classes.select("alike", "id", "copies").join(counts, "id", "left").join(components, "id", "left")
    out = rows.select("vec_id", F.coalesce("alike", F.col("vec_id").cast("string").cast("binary")).alias("alike")).join(known, "alike", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "id", "vec_id"))
    return out.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _links(classes: DataFrame, total: int, cosine: float, recall: float, kind: str) -> DataFrame:
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("data").toPandas()["data"]
    index = classes.sparkSession.sparkContext.broadcast(fit_index(_unit(pa.array(sample, pa.binary()), kind), total, cosine, recall))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.value.cells(_unit(batch["data"], kind), index.value.visits)
                columns = [*batch.columns, pa.array(cells[:, 0], pa.int64()), pa.array(list(cells), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "visited"])

    placed = reliable_checkpoint(classes.mapInArrow(assign, "id long, copies long, data binary, cell long, visited array<long>"))
    # Full cells, and those that many visit, are cut into tiles.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    visitors = placed.select(F.explode("visited").alias("at")).groupBy("at").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("shares"))
    sizes = sizes.withColumnRenamed("cell", "at").join(visitors, "at")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def one(n: str):
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    columns = ["at", "tile", "share", "visitor", "id", "copies", "cell", "visited", "data"]
    here = placed.withColumn("at", F.col("cell")).join(sizes, "at").withColumn("tile", one("tiles")).withColumn("share", every("shares"))
    there = placed.withColumn("at", F.explode("visited")).withColumn("visited", F.lit(None).cast("array<long>")).join(sizes, "at")
    there = there.withColumn("tile", every("tiles")).withColumn("share", one("shares"))
    both = here.withColumn("visitor", F.lit(False)).select(columns).union(there.withColumn("visitor", F.lit(True)).select(columns))
    return both.groupBy("at", "tile", "share").applyInArrow(_compare(cosine, kind), "id long, links long, other long")
