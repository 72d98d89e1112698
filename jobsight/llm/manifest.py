"""A manifest that proves each document unchanged by one digest for the whole dataset.

Digests of documents are the leaves of one binary tree per language; the roots of these
are the leaves of a last tree, whose root stands for all documents. A document's proof is
the list of siblings on its way up, with which anyone can compute the root again.

Proofs are put together by pointer jumping. At first every node knows the sibling on
the way to its parent. In each round, nodes join with the one they point to and take
over its siblings and its pointer, which doubles the distance, so that a tree of
height h needs log2(h) rounds. Only nodes that later rounds ask for take part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.operators.ordered import with_position
from jobsight.session import reliable_checkpoint

#: Levels of a tree that one task builds at a time, from up to 2 ** LEVELS neighbours.
LEVELS = 12
#: A step of a proof: L or R, the side of the sibling, and its digest; or O and zeros where a node has none.
STEP_BYTES = 33

_NODES = "tree long, level int, place long, n long, digest string, step binary, id string"


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 in hex over the values, each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _subtree(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Neighbouring nodes of one level and all their ancestors of the next levels, each but the last with the step to its parent."""
    tree, level, n = int(nodes["tree"].iloc[0]), int(nodes["level"].iloc[0]), int(nodes["n"].iloc[0])
    nodes = nodes.sort_values("place")
    digests, ids, place = nodes["digest"].tolist(), nodes["id"].tolist(), int(nodes["place"].iloc[0])
    rows = []
    for _ in range(levels):
        if n == 1:
            break
        for i, digest in enumerate(digests):
            sibling = i ^ 1
            step = b"O" + bytes(32) if sibling >= len(digests) else (b"R" if sibling > i else b"L") + bytes.fromhex(digests[sibling])
            rows.append((tree, level, place + i, n, digest, step, ids[i]))
        digests = [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
        ids, level, place, n = [None] * len(digests), level + 1, place // 2, -(-n // 2)
    rows += [(tree, level, place + i, n, digest, None, ids[i]) for i, digest in enumerate(digests)]
    return pd.DataFrame(rows, columns=list(nodes.columns))


def _build(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots, and the roots, of trees given by ``tree, place, n, digest, id`` of their leaves."""
    top = leaves.select("tree", F.lit(0).alias("level"), "place", "n", "digest", F.lit(None).cast("binary").alias("step"), "id")
    below, roots, levels = [], [], LEVELS
    while True:
        block = F.shiftright("place", levels).alias("block")
        nodes = reliable_checkpoint(top.groupBy("tree", block).applyInPandas(lambda block: _subtree(block, levels), _NODES))
        below.append(nodes.where("step IS NOT NULL"))
        roots.append(nodes.where("step IS NULL AND n = 1"))
        top = nodes.where("step IS NULL AND n > 1")
        if top.isEmpty():
            return reduce(DataFrame.union, below), reduce(DataFrame.union, roots)


def _proofs(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``tree, digest, id, proof`` of every leaf, the proof being its steps up to the root of its tree."""
    height = roots.agg(F.max("level")).first()[0] or 0
    known = nodes.select("tree", "level", "place", F.col("step").alias("proof"), F.when(F.col("level") == 0, F.col("digest")).alias("digest"), "id")
    distance = 1
    while distance < height:
        onward = known.where(F.col("level") % (2 * distance) == distance)
        onward = onward.select("tree", (F.col("level") - distance).alias("level"), F.col("place").alias("above"), F.col("proof").alias("onward"))
        known = known.where(F.col("level") % (2 * distance) == 0).withColumn("above", F.expr(f"shiftright(place, {distance})"))
        known = known.join(onward, ["tree", "level", "above"], "left")
        # Written down, as the next round reads it twice.
        known = reliable_checkpoint(known.select("tree", "level", "place", F.concat("proof", F.coalesce("onward", F.lit(b""))).alias("proof"), "digest", "id"))
        distance *= 2
    alone = roots.where("level = 0").select("tree", "digest", "id", F.lit(b"").alias("proof"))
    return known.where("level = 0").select("tree", "digest", "id", "proof").union(alone)


def build_manifest(docs: DataFrame, key: str, columns: Sequence[str], group: str) -> DataFrame:
    """``key, leaf, subroot, root, proof`` of every row of ``docs``.

    A leaf is the digest of ``columns``. Leaves of one ``group`` stand in the order of
    ``key``, groups in that of their names (null first); every two neighbours give the
    digest of their joined hex text, a last one alone that of its own. Rows that agree in
    group and key are put in order by their digests. No rows give an empty manifest.
    """
    leaves = docs.select(F.col(group).alias("group"), F.col(key).alias("key"), record_digest([F.col(c) for c in columns]).alias("digest"))
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    leaves = reliable_checkpoint(with_position(leaves, order, "position"))
    groups = leaves.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    groups = reliable_checkpoint(groups.select("*", (F.row_number().over(Window.orderBy("first")) - 1).cast("long").alias("tree"), F.count("*").over(Window.partitionBy()).alias("trees")))
    placed = leaves.join(groups.withColumnRenamed("group", "name"), F.col("group").eqNullSafe(F.col("name")))
    nodes, subroots = _build(placed.select("tree", (F.col("position") - F.col("first")).alias("place"), "n", "digest", F.col("key").cast("string").alias("id")))
    tops = subroots.join(groups.select("tree", "trees"), "tree")
    top_nodes, root = _build(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("n"), "digest", F.col("tree").cast("string").alias("id")))
    above = _proofs(top_nodes, root).select(F.col("id").cast("long").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    proofs = _proofs(nodes, subroots).join(above, "tree")
    only = root.select("digest").first()
    return proofs.select(
        F.col("id").cast(docs.schema[key].dataType).alias(key),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(only and only.digest).cast("string").alias("root"),
        F.concat("proof", "above").alias("proof"),
    )


def _steps(proof: Column) -> Column:
    """The proof's steps as (side, sibling), the sibling in hex or empty."""
    count = F.octet_length(proof) / STEP_BYTES
    starts = F.filter(F.sequence(F.lit(0), count.cast("int")), lambda i: i < count)

    def step(i: Column) -> Column:
        side = F.substring(proof, i * STEP_BYTES + 1, F.lit(1)).cast("string")
        sibling = F.lower(F.hex(F.substring(proof, i * STEP_BYTES + 2, F.lit(STEP_BYTES - 1))))
        return F.struct(side.alias("side"), F.when(side == "O", "").otherwise(sibling).alias("sibling"))

    return F.transform(starts, step)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 in hex over a proof's siblings, from the leaf's to the root's."""
    return F.sha2(F.array_join(_steps(proof)["sibling"], ""), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""

    def up(digest: Column, step: Column) -> Column:
        joined = F.when(step["side"] == "L", F.concat(step["sibling"], digest)).otherwise(F.concat(digest, step["sibling"]))
        return F.sha2(joined, 256)

    return F.aggregate(_steps(proof), leaf, up)


def verify_documents(docs: DataFrame, manifest: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The manifest's rows with ``folded_root``, which the present documents lead to, and whether it equals the root.

    Documents that are gone have neither root nor a match: ``verified`` is false. Those
    that the manifest does not know are left out. ``key`` must be unique and not null.
    """
    now = docs.select(key, record_digest([F.col(c) for c in columns]).alias("leaf_now"))
    checked = manifest.join(now, key, "left").withColumn("folded_root", fold_proof(F.col("leaf_now"), F.col("proof"))).drop("leaf_now")
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
