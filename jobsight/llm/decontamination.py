"""Benchmark passages in documents, by Wu-Manber search over words.

The test strings are all windows of ten consecutive words of the benchmark
items. A cursor looks at the last two words under a window: a shift table says
how far it may move on without missing a test string. Where it may not move,
the hash of the words under the window selects the test strings to try, and
comparing the words themselves confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.llm.words import Words, byte_set, chunks, find_words, mix

#: All ASCII characters but digits and letters, upper-case ones being lower-cased first.
PUNCTUATION = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Bytes of benchmark text that one pass over the documents searches for.
PASS_BYTES = 16_000_000
#: Words between the places where cursors start.
STRIDE = 128

_TABLE_BITS = np.uint64(64 - 20)
_PLACE = np.random.default_rng(5).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def _joined(hashes: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """One hash for the ``n`` words from each beginning."""
    out = np.zeros(len(begins), np.uint64)
    for k in range(n):
        out += hashes[begins + k] * _PLACE[k % 64]
    return mix(out)


@dataclass
class Patterns:
    """Test strings of one length, in words, and the tables to find them with."""

    length: int
    block: int
    shift: np.ndarray
    keys: np.ndarray
    texts: list[tuple[bytes, ...]]
    items: list[set[int]]

    @classmethod
    def of(cls, length: int, strings: dict[tuple[bytes, ...], set[int]], hashed: dict[bytes, int]) -> Patterns:
        block = min(2, length)
        texts = list(strings)
        words = np.array([[hashed[w] for w in t] for t in texts], np.uint64)
        flat, begins = words.ravel(), np.arange(len(texts)) * length
        shift = np.full(1 << 20, length - block + 1, np.uint8 if length < 256 else np.int64)
        for end in range(block, length + 1):  # later blocks allow smaller shifts
            shift[_joined(flat, begins + end - block, block) >> _TABLE_BITS] = length - end
        keys = _joined(flat, begins, length)
        order = np.argsort(keys, kind="stable")
        return cls(length, block, shift, keys[order], [texts[k] for k in order], [strings[texts[k]] for k in order])

    def occurrences(self, words: Words) -> list[tuple[int, int]]:
        """(first word, number of the test string) of all occurrences; they may lie across texts."""
        last = len(words.hashes) - self.length
        at = np.arange(0, last + 1, STRIDE)
        stop = np.minimum(at + STRIDE, last + 1)
        tried = []
        while len(at):
            shift = self.shift[_joined(words.hashes, at + self.length - self.block, self.block) >> _TABLE_BITS]
            tried.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        if not tried:
            return []
        begins = np.concatenate(tried)
        keys = _joined(words.hashes, begins, self.length)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        found = []
        for k in np.flatnonzero(low < high):
            text = tuple(words.word(i) for i in range(begins[k], begins[k] + self.length))
            found += [(int(begins[k]), p) for p in range(low[k], high[k]) if self.texts[p] == text]
        return found


def compile_patterns(items: list[tuple[int, str]], window: int) -> list[Patterns]:
    """The windows of all items, grouped by length; an item shorter than a window is one itself."""
    if not items:
        return []
    words = find_words(pa.array([text for _, text in items], pa.string()), PUNCTUATION)
    strings: dict[int, dict[tuple[bytes, ...], set[int]]] = {}
    hashed = {}
    for (item, _), begin, end in zip(items, words.first[:-1], words.first[1:]):
        own = [words.word(i) for i in range(begin, end)]
        hashed.update(zip(own, words.hashes[begin:end].tolist()))
        n = min(window, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            strings.setdefault(n, {}).setdefault(tuple(own[k : k + n]), set()).add(item)
    return [Patterns.of(n, found, hashed) for n, found in sorted(strings.items())]


def _search(patterns):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = find_words(batch["text"], PUNCTUATION)
            hits: list[list[tuple[int, int]]] = [[] for _ in range(batch.num_rows)]
            items: list[set[int]] = [set() for _ in range(batch.num_rows)]
            for group in patterns.value:
                for begin, p in sorted(group.occurrences(words)):
                    doc = int(np.searchsorted(words.first, begin, "right")) - 1
                    if begin + group.length <= words.first[doc + 1]:
                        own = begin - int(words.first[doc])
                        hits[doc].append((own, own + group.length))
                        items[doc] |= group.items[p]
            spans = [[{"first": a, "end": b} for a, b in merged(x)] for x in hits]
            columns = [
                *(batch[name] for name in batch.schema.names if name != "text"),
                pa.array(np.diff(words.first), pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*(n for n in batch.schema.names if n != "text"), "n_words", "spans", "items"])

    return search


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _merged(spans: Column) -> Column:
    """:func:`merged` as a column expression."""
    empty = F.array().cast("array<struct<first: bigint, end: bigint>>")

    def add(out: Column, span: Column) -> Column:
        last = F.element_at(out, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(out) > 0) & (span["first"] <= F.try_element_at(out, F.lit(-1))["end"])
        return F.when(touches, F.concat(F.slice(out, 1, F.size(out) - 1), F.array(joined))).otherwise(F.concat(out, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    ``docs`` has ``doc_id`` (long) and ``text``, ``benchmark`` ``item_id`` (long)
    and ``text``; other columns are ignored, as are items without id. Words are
    runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
    Returns for each row doc_id, n_words, spans (an array of first and end: word
    numbers inside some occurrence) and items (the ids found, sorted). A text
    that is null or empty has no words and no hits.

    The documents are read once for every 16 MB of benchmark text, which is all
    that a task or the driver holds of it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    schema = "doc_id long, n_words long, spans array<struct<first: bigint, end: bigint>>, items array<bigint>"
    passes = [docs.sparkSession.sparkContext.broadcast(compile_patterns(block, window)) for block in _blocks(benchmark)]
    if len(passes) == 1:
        return docs.mapInArrow(_search(passes[0]), schema)

    # Rows that are copies give the same arrays, so the sets below hold one for each pass.
    docs = docs.select("doc_id", F.sha2("text", 256).alias("text_key"), "text")
    schema = schema.replace("n_words", "text_key string, n_words")
    found = [docs.mapInArrow(_search(p), schema).withColumn("pass", F.lit(k)) for k, p in enumerate(passes)]
    rows = reduce(DataFrame.union, found).groupBy("doc_id", "text_key", "n_words").agg(
        _merged(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.count_if(F.col("pass") == 0).alias("copies"),
    )
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("text_key", "copies", "copy")


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of about PASS_BYTES of text; one list at least."""
    block, size, none = [], 0, True
    for item, text in benchmark.toLocalIterator():
        block.append((item, text))
        size += len(text.encode())
        if size >= PASS_BYTES:
            yield block
            block, size, none = [], 0, False
    if block or none:
        yield block
