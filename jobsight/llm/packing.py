"""Packing tokenised documents into as few sequences as possible.

What counts is only how many pieces of each length there are, and there are no
more lengths than a sequence has tokens. So the packing is planned on those
counts, however many documents stand behind them: first sets of pieces that some
best packing surely has (the dominance criterion of Martello and Toth) are taken
out, then best fit fills sequences with the rest. Pieces then take their places
by their rank among those of equal length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsight.llm.words import chunks
from jobsight.session import reliable_checkpoint

#: Pieces that are ranked together, on average.
PIECES_PER_BLOCK = 1_000_000

#: How byte-level vocabularies of this kind split texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _encoding(definition: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file, for the faster encoder that gives the same ids."""
    tokenizer = json.loads(definition)
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    # Such files write bytes that are not printable as the characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(other)}
    ranks = {bytes(map(byte.__getitem__, token)): n for token, n in tokenizer["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(definition: str, text: str) -> bytes:
    """A text's token ids as little-endian unsigned 32-bit numbers."""
    try:
        ids = _encoding(definition).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # hundreds of thousands of blanks in a row are too much for its pattern
        ids = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    return np.asarray(ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: doc_id, piece, start, length and ids_crc32.

    ``docs`` has ``doc_id`` (long) and ``text``; a null text is an empty one. The
    tokenizer is a byte-level BPE in a JSON file of the ``tokenizers`` library. Each document ends in a token 0. All pieces but the first are full.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(definition.value, text or "") + bytes(4)
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _largest(counts: np.ndarray, most: int) -> int:
    """The largest length up to ``most`` that pieces are left of, else 0."""
    left = np.flatnonzero(counts[: most + 1])
    return int(left[-1]) if len(left) else 0


def dominant_sets(counts: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Sets of lengths, and how many sequences hold just such a set, which some best packing has.

    ``counts[n]`` pieces have length n; those in the sets are taken out of it.
    The longest piece that fits beside another goes with it if it fills the
    sequence or if no two pieces fit there: it could replace what else stands
    there in any packing.
    """
    capacity, changed = len(counts) - 1, True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                rest = capacity - length
                beside = _largest(counts, rest)
                small = np.flatnonzero(counts)[:2]
                least_two = 2 * small[0] if len(small) and counts[small[0]] > 1 else small.sum() if len(small) == 2 else rest + 1
                counts[length] += 1
                if not beside:
                    own, times = Counter([length]), int(counts[length])
                elif beside == rest or least_two > rest:
                    own = Counter([length, beside])
                    times = min(int(counts[n]) // k for n, k in own.items())
                else:
                    break
                for n, k in own.items():
                    counts[n] -= k * times
                changed = True
                yield own, times


def best_fit(counts: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Sets like those of :func:`dominant_sets` for all pieces.

    A sequence begins with the longest piece left. Then comes the piece that,
    with the best partner beside it, leaves the least room.
    """
    capacity = len(counts) - 1
    while counts.any():
        own, rest, left = Counter(), capacity, counts.copy()
        while longest := _largest(left, rest):
            times = 1
            if not own:
                length = longest
            elif 3 * longest <= rest:
                length, times = longest, min(int(left[longest]), rest // longest - 2)
            else:
                lengths = np.flatnonzero(left[: rest + 1])
                upto = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
                partner = upto[rest - lengths]
                partner = np.where((partner == lengths) & (left[lengths] == 1), upto[lengths - 1], partner)
                length = int(lengths[::-1][(lengths + partner)[::-1].argmax()])
            own[length] += times
            left[length] -= times
            rest -= length * times
        times = min(int(counts[n]) // k for n, k in own.items())
        for n, k in own.items():
            counts[n] -= k * times
        yield own, times


def plan_packing(counts: np.ndarray) -> np.ndarray:
    """Where pieces go: rows of length, rank, sequences, first sequence and offset, sorted.

    They hold for the pieces of that length from that rank to the next row's.
    The k-th of them goes to sequence ``first + k % sequences``, and there
    ``length * (k // sequences)`` behind the offset.
    """
    counts, ranks, rows, sequence = counts.copy(), np.zeros(len(counts), np.int64), [], 0
    for found in (dominant_sets, best_fit):
        for own, times in found(counts):
            offset = 0
            for length, k in own.items():
                rows.append((length, ranks[length], times, sequence, offset))
                ranks[length] += k * times
                offset += length * k
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """The sequence and the place there of every piece of every document.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id (from 0) and
    offset; see :func:`token_pieces` for the first five. The pieces of a sequence
    follow each other without gaps. Rows that repeat are packed like others.
    """
    pieces = reliable_checkpoint(token_pieces(docs, tokenizer_path, capacity).withColumn("number", F.monotonically_increasing_id()))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = docs.sparkSession.sparkContext.broadcast(plan_packing(counts))

    # Ranks among equal lengths, counted block by block since one length may have most pieces.
    blocks = max(1, int(counts.sum()) // PIECES_PER_BLOCK)
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("number"), F.lit(blocks)))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "block").count().select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("number")) - 1
    ranked = pieces.withColumn("within", within).join(starts, ["length", "block"]).withColumn("rank", F.col("before") + F.col("within"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        keys = rows[:, 0] << 48 | rows[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            own = rows[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            k = rank - own[:, 1]
            columns = [*batch.columns[:-1], pa.array(own[:, 3] + k % own[:, 2]), pa.array(own[:, 4] + length * (k // own[:, 2]))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, "rank").mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
