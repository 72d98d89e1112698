"""Words of many texts at once, as arrays of 64-bit hashes.

Texts come as Arrow columns. All separators of the operators here are ASCII,
so words can be found in the UTF-8 bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

#: Bytes of text handled at once; the arrays below take about 60 times as much memory.
CHUNK_BYTES = 2_000_000

_BASE, _BLOCK = 0x9E3779B97F4A7C15, 4096
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)

#: A-Z lower-cased, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text each, or of one row."""
    for batch in batches:
        ends = text_bytes(batch[column])[1]
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, one after another, and the offsets between them; a null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where maximal runs of the wanted bytes begin and end; a run never spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = wanted[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a text's end also ends its last run
    return np.flatnonzero(inside[1:] & (~inside[:-1] | edge)), np.flatnonzero(inside[:-1] & (~inside[1:] | edge))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of some texts: their hashes, where each begins and ends in
    ``data``, and the number of words before each text (and after the last)."""

    data: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.begins[i] : self.ends[i]].tobytes()


def find_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """Lower-case A-Z and split every text at runs of separator bytes."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    begins, ends = runs(data, offsets, ~separators)
    blocks = len(data) // _BLOCK + 1
    power = np.multiply.outer(_powers(pow(_BASE, _BLOCK, 1 << 64), blocks), _powers(_BASE, _BLOCK)).ravel()[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power, out=sums[1:])
    back = _powers(pow(_INVERSE, _BLOCK, 1 << 64), blocks)[begins // _BLOCK] * _powers(_INVERSE, _BLOCK)[begins % _BLOCK]
    return Words(data, mix((sums[ends] - sums[begins]) * back), begins, ends, np.searchsorted(begins, offsets))


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with the given columns in place of those of the same names, or after the others."""
    names = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in names), *columns.values()], [*names, *columns])


def added(schema: StructType, columns: str) -> StructType:
    """The schema that :func:`with_columns` leads to; ``columns`` like "a long, b string"."""
    new = StructType.fromDDL(columns)
    return StructType([f for f in schema if f.name not in new.names] + new.fields)
