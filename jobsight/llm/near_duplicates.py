"""Near-duplicate documents by min-max hashing.

Each permutation of the shingles gives two signature values, the smallest and
the largest, so 144 permutations give the 288 values that 48 bands of six need.
Two sets that are 75% alike share a band with a chance of 99.99%, two that are
30% alike with one of 3%. Documents that share a band are only candidates: their
whole shingle sets decide whether they are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.components import connected_components
from jobsight.llm.words import byte_set, chunks, find_words, mix
from jobsight.session import written_table

WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
BANDS, BAND_VALUES = 48, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Documents and shingles of a group that are compared in one task.
TILE_DOCS, TILE_SHINGLES = 4_000, 4_000_000

_random = np.random.default_rng(11)
_PLACE = _random.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
_FACTOR = _random.integers(1, 1 << 63, PERMUTATIONS, np.uint64) | np.uint64(1)
_TERM = _random.integers(1, 1 << 63, PERMUTATIONS, np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A text of fewer words than ``size`` has all its words as one shingle; one
    without words has none.
    """
    words = find_words(texts, WHITE_SPACE)
    n = max(0, len(words.hashes) - size + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled += words.hashes[k : k + n] * _PLACE[k]
    rolled = mix(rolled)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= size:
            sets.append(np.unique(rolled[begin : end - size + 1]))
        else:
            sets.append(mix(np.sum(words.hashes[begin:end] * _PLACE[: end - begin], keepdims=True)) if end > begin else rolled[:0])
    return sets


def min_max(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest and the largest value of each non-empty set under every permutation, as (values, sets)."""
    shingles, begins = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((2 * PERMUTATIONS, len(sets)), np.uint64)
    for k in range(PERMUTATIONS):
        permuted = shingles * _FACTOR[k] + _TERM[k]
        out[2 * k], out[2 * k + 1] = np.minimum.reduceat(permuted, begins), np.maximum.reduceat(permuted, begins)
    return out


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            ids, sets = batch["doc_id"], shingle_sets(batch["text"], size)
            full = [k for k, s in enumerate(sets) if len(s)]
            bands: list = [[]] * len(sets)
            if full:
                values = min_max([sets[k] for k in full]).reshape(BANDS, BAND_VALUES, -1)
                keys = mix((values * _PLACE[:BAND_VALUES, None]).sum(1) + np.arange(BANDS, dtype=np.uint64)[:, None]).view(np.int64).T
                for k, row in zip(full, keys):
                    bands[k] = row
            alike = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else b"%d" % k.as_py() if k.is_valid else b"" for k, s in zip(ids, sets)]
            columns = [ids, pa.array(map(len, sets), pa.int64()), pa.array(alike, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    return describe


def _links(size: int, percent: int):
    def links(key: tuple, group: pa.Table) -> pa.Table:
        """Each document of a group that links join to a smaller doc_id, with the smallest one."""
        ids, tile = group["doc_id"].to_numpy(), group["tile"].to_numpy()
        sets = [s for batch in chunks(group.select(["text"]).combine_chunks().to_batches(), "text") for s in shingle_sets(batch["text"], size)]
        lengths = np.array([len(s) for s in sets])
        sketch = np.concatenate([mix(min_max(sets[k : k + 500])).astype(np.uint8).T for k in range(0, len(sets), 500)])
        apart, label = tile.min() != tile.max(), np.arange(len(ids))
        for i in range(len(ids) - 1):
            likely = (label[i + 1 :] != label[i]) & (100 * np.minimum(lengths[i + 1 :], lengths[i]) >= percent * np.maximum(lengths[i + 1 :], lengths[i]))
            if apart:
                likely &= tile[i + 1 :] != tile[i]
            others = np.flatnonzero(likely) + i + 1
            # The sketch only rules out pairs that are far below the threshold.
            for j in others[(sketch[others] == sketch[i]).mean(1) >= percent / 100 - 0.15]:
                if label[i] != label[j]:
                    common = lengths[i] + lengths[j] - len(np.union1d(sets[i], sets[j]))
                    if 100 * common >= percent * (lengths[i] + lengths[j] - common):
                        label[label == label[j]] = label[i]
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        joined = least[label] < ids
        return pa.table({"a": ids[joined], "b": least[label][joined]})

    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns for each row doc_id, n_shingles, component_id (the smallest doc_id
    that links reach) and kept (true for that document alone).

    Texts without words, empty and null ones are linked with nothing. Rows that
    repeat a doc_id are one node of the graph. A row without doc_id has no
    component and is kept.

    Documents with equal sets are compared once. Those that share a band, also
    through others, form a group; a large group is cut into tiles, and every
    two tiles are compared in a task of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written_table(docs.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, set_key binary, bands array<long>"))
    classes = sets.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    bands = sets.where("doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")).select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(bands.join(shared, "band").select("doc_id", "leader"), "doc_id", "leader")

    groups = groups.join(sets.groupBy(F.col("doc_id").alias("node")).agg(F.max("n_shingles").alias("n")), "node")
    tiles = F.ceil(F.greatest(F.sum("n") / TILE_SHINGLES, F.count("*") / TILE_DOCS)).cast("int")
    groups = groups.join(groups.groupBy("component").agg(tiles.alias("tiles")), "component")
    groups = groups.select("node", "component", "tiles", F.pmod(F.xxhash64("node"), "tiles").cast("int").alias("tile"))
    members = docs.join(groups, docs.doc_id == groups.node).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    members = members.select("doc_id", "text", "tile", "component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    links = members.groupBy("component", "low", "high").applyInArrow(_links(shingle_words, percent), "a long, b long")

    linked = connected_components(links, "a", "b").withColumnRenamed("node", "first_id")
    out = sets.join(classes, "set_key", "left").join(linked, "first_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
