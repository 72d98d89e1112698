"""Passwords, keys and tokens in texts.

Three patterns find what is written like a secret. The rest are runs of key
characters that look like random bytes written in hex, base 32, base 36 or base 64.
Such a run must pass a battery of randomness tests, and its characters must follow
each other in a way that is far less likely in ordinary words. Both tests miss a
fixed share of random runs at most, at every length and whatever other texts hold.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.words import LOWER, added, byte_set, chunks, runs, text_bytes, with_columns

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

# These work on text whose A-Z are lower-cased, except ACCESS.
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = byte_set((0x30, 0x39), (0x61, 0x66))

KEY_CHARACTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x2B, 0x2B), (0x2F, 0x2F), (0x5F, 0x5F), (0x2D, 0x2D))
#: Shorter runs count as words, from which the order of characters in text is learned.
LEAST_LENGTH = 16
#: Share of random runs of any length that each of the two tests may take for text.
MISSED = 0.01
_MISSED_SIGMAS = 2.326
#: Share of text among the runs reported as random, as long as MISSED allows it.
FALSE_REPORTS = 0.05
#: The least limit in bits, under the same condition: text follows the order of characters only roughly.
LEAST_LIMIT = 10
#: What is likely in these counts as likely in text, even if the words of the texts at hand have nothing like it.
ORDINARY_WORDS = """
the and that have with this from they would there their which people about other after first these because through between
International government information development different understanding University something HTTP JSON NATO README getValue setName toString isEmpty fileName userId
der die und nicht eine sich auch werden Gesellschaft Schifffahrt Entwicklung zwischen Wissenschaft Dampf Donau durch haben
les des que dans pour avec sont cette mais comme gouvernement toujours entre aussi beaucoup los las una para como pero
desarrollo nosotros cuando tambien sobre this-is-a-page state-of-the-art rather-long-name some_long_name 2024 1999 v2 mp3
"""

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [
    _DIGITS + _LOWER[:6],
    _DIGITS + _UPPER[:6],
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
]


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(run: str) -> float:
    """The chance that random text of the inferred encoding looks as uneven as ``run``.

    The smallest p-value of four tests, times four: chi-squared for equal shares
    of all characters, the same for capitals, small letters and the rest, runs
    above and below the middle of the alphabet, and correlation between
    neighbours. 0 for digits alone and for characters
    that no encoding has together.
    """
    own, n = set(run), len(run)
    alphabet = next((a for a in ENCODINGS if own <= set(a)), None)
    if alphabet is None or own <= set(_DIGITS):
        return 0.0
    size = len(alphabet)
    chi = size / n * sum(c * c for c in Counter(run).values()) - n
    even = ((chi / (size - 1)) ** (1 / 3) - 1 + 2 / (9 * (size - 1))) / math.sqrt(2 / (9 * (size - 1)))
    sorts = [sum(map(member, alphabet)) / size for member in (str.isupper, str.islower, str.isdigit)]
    sorts = [(share, sum(map(member, run))) for share, member in zip(sorts, (str.isupper, str.islower, str.isdigit)) if share]
    uneven = sum((found - n * share) ** 2 / (n * share) for share, found in sorts)
    mixed = math.exp(-uneven / 2) if len(sorts) == 3 else math.erfc(math.sqrt(uneven / 2))
    x = np.array([alphabet.index(c) for c in run])
    high = 2 * x >= size
    a = int(high.sum())
    b = n - a
    if not a or not b or x.std() == 0:
        return 0.0
    changes, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
    spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    serial = np.corrcoef(x[1:], x[:-1])[0, 1] if x[1:].std() and x[:-1].std() else 1.0
    return min(1.0, 4 * min(_normal_tail(even), mixed, 2 * _normal_tail(abs(changes - mean) / spread), 2 * _normal_tail(abs(serial) * math.sqrt(n - 1))))


def _long_runs(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray, least: int) -> list[tuple[int, int]]:
    begins, ends = runs(data, offsets, wanted)
    long = ends - begins >= least
    return list(zip(begins[long].tolist(), ends[long].tolist()))


_KEYS = _DIGITS + _UPPER + _LOWER + "+/_-"
_CODE = np.zeros(256, np.int64)
_CODE[np.frombuffer(_KEYS.encode(), np.uint8)] = np.arange(len(_KEYS))
#: Digit, capital, small letter or mark; and the character without its case.
_SORT = np.array([0] * 10 + [1] * 26 + [2] * 26 + [3] * 4)
_PLAIN = np.array([*range(36), *range(10, 36), *range(36, 40)])


def _pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each key character follows each other one within words."""
    begins, ends = runs(data, offsets, KEY_CHARACTERS)
    word = np.repeat(np.where(ends - begins < LEAST_LENGTH, np.arange(len(begins)), -1), ends - begins)
    code = _CODE[data[KEY_CHARACTERS[data]]]
    together = (word[1:] == word[:-1]) & (word[1:] >= 0)
    return np.bincount((code[:-1] * len(_KEYS) + code[1:])[together], minlength=len(_KEYS) ** 2)


def _chances(pairs: np.ndarray) -> np.ndarray:
    """The chance of each character after each other one: that of its sort, times that of its choice within the sort."""
    pairs = pairs.reshape(len(_KEYS), len(_KEYS))
    sorts, plain = np.ones((4, 4)), np.full((40, 40), 0.5)
    np.add.at(sorts, (_SORT[:, None], _SORT[None, :]), pairs)
    np.add.at(plain, (_PLAIN[:, None], _PLAIN[None, :]), pairs)
    sorts /= sorts.sum(1, keepdims=True)
    for part in (slice(0, 10), slice(10, 36), slice(36, 40)):
        plain[:, part] /= plain[:, part].sum(1, keepdims=True)
    return sorts[_SORT[:, None], _SORT[None, :]] * plain[_PLAIN[:, None], _PLAIN[None, :]]


def _text_bits(pairs: np.ndarray) -> np.ndarray:
    """Bits that each character takes after each other one in text, learned half from ``pairs`` and half from ORDINARY_WORDS."""
    return -np.log2((_chances(pairs) + _chances(_pairs(*text_bytes(pa.array([ORDINARY_WORDS]))))) / 2)


@dataclass
class RandomRuns:
    """Tells random runs from text; ``limit`` is how many bits longer they must be as text than as random characters."""

    bits: np.ndarray
    limit: float = 0.0

    def __post_init__(self) -> None:
        # Per encoding: mean and variance of a character's excess over random ones, and covariance with the next.
        self.moments = []
        for alphabet in ENCODINGS:
            own = _CODE[np.frombuffer(alphabet.encode(), np.uint8)]
            excess = self.bits[np.ix_(own, own)] - math.log2(len(alphabet))
            self.moments.append((excess.mean(), excess.var(), float(np.mean(excess.mean(0) * excess.mean(1)) - excess.mean() ** 2)))

    def evidence(self, run: bytes) -> tuple[float, float]:
        """Bits that the run takes more as text than as random characters, and what all but MISSED of random runs of its length reach."""
        own, n = set(run.decode()), len(run) - 1
        k = next((k for k, a in enumerate(ENCODINGS) if own <= set(a)), None)
        if k is None:
            return -math.inf, 0.0
        code, (mean, variance, next_one) = _CODE[np.frombuffer(run, np.uint8)], self.moments[k]
        spread = math.sqrt(max(0.0, n * variance + 2 * (n - 1) * next_one))
        return float(self.bits[code[:-1], code[1:]].sum()) - n * math.log2(len(ENCODINGS[k])), n * mean - _MISSED_SIGMAS * spread

    def is_random(self, run: bytes) -> bool:
        found, reached = self.evidence(run)
        return found >= min(self.limit, reached) and randomness(run.decode()) > MISSED


def learn_random_runs(docs: DataFrame) -> RandomRuns:
    """The order of characters in the texts' words, and the limit that keeps text among the reported runs to FALSE_REPORTS.

    Text takes b bits more than random characters with a chance of 2^-b at most, so
    the limit is that of a Benjamini-Hochberg procedure over all different long runs. Only
    counts come to the driver: of pairs of characters, and of runs by whole bits.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(_KEYS) ** 2, np.int64)
        for batch in chunks(batches, "text"):
            counts += _pairs(*text_bytes(batch["text"]))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "n"])

    pairs = np.zeros(len(_KEYS) ** 2)
    for row in docs.select("text").mapInArrow(paired, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row.pair] += row.n
    judge = RandomRuns(_text_bits(pairs))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            found = [data[a:b].tobytes() for a, b in _long_runs(data, offsets, KEY_CHARACTERS, LEAST_LENGTH)]
            bits = [min(200, math.floor(max(0.0, judge.evidence(run)[0]))) for run in found]
            bits = [b if b and randomness(run.decode()) > MISSED else 0 for b, run in zip(bits, found)]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.int64()), pa.array(found, pa.binary())], ["bits", "run"])

    different = docs.select("text").mapInArrow(weighed, "bits long, run binary").select("bits", F.xxhash64("run")).distinct()
    counts = {r.bits: r["count"] for r in different.groupBy("bits").count().collect()}
    total, reported, limit = sum(counts.values()), 0, math.inf
    for bits in sorted(counts, reverse=True):
        reported += counts[bits]
        if total * 2.0**-bits <= FALSE_REPORTS * reported:
            limit = bits
    return RandomRuns(judge.bits, max(limit, LEAST_LIMIT))


def spans_of(text: bytes, random: list[tuple[int, int]], hexes: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all secrets in a text, in bytes and in order."""
    found = [(a, 2, b) for a, b in hexes]
    lower = LOWER[np.frombuffer(text, np.uint8)].tobytes()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(lower) if len(m[1]) >= 8]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if not found or not random:
        return sorted(found) + [(a, 3, b) for a, b in random]
    found.sort()
    starts, reach = [a for a, _, _ in found], [0, *accumulate((b for _, _, b in found), max)]
    # Spans that start before a run ends overlap it if one of them ends after its start.
    return sorted(found + [(a, 3, b) for a, b in random if reach[bisect_left(starts, b)] <= a])


def in_code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans with starts and ends that count code points instead of UTF-8 bytes."""
    if not spans:
        return []
    # All bytes but the first of a code point are 0x80 to 0xBF.
    begun = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
    return [(int(begun[a]), k, int(begun[b])) for a, k, b in spans]


def _scan(docs: DataFrame, columns: str, result) -> DataFrame:
    """``docs`` with columns that ``result`` makes of the texts and their spans in bytes."""
    judge = learn_random_runs(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            by_text: dict[str, dict[int, list]] = {"hex": {}, "random": {}}
            random = [(a, b) for a, b in _long_runs(data, offsets, KEY_CHARACTERS, LEAST_LENGTH) if judge.is_random(data[a:b].tobytes())]
            for kind, found in (("hex", _long_runs(data, offsets, HEX, 32)), ("random", random)):
                for a, b in found:
                    k = int(np.searchsorted(offsets, a, "right")) - 1
                    by_text[kind].setdefault(k, []).append((a - int(offsets[k]), b - int(offsets[k])))
            texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            spans = [spans_of(t, by_text["random"].get(k, []), by_text["hex"].get(k, [])) for k, t in enumerate(texts)]
            yield with_columns(batch, **result(batch, texts, spans))

    return docs.mapInArrow(scan, added(docs.schema, columns))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets: an array of kind, start and end.

    Starts and ends count code points, the end being exclusive. The kinds are
    assign (a value given to a name like "password" or "token"), access (a key
    id that begins with AKIA), hex (32 or more lower-case hex digits) and random
    (a run of 16 or more key characters that looks random and overlaps no other
    span). A null or empty text has none. A column named secrets is
    replaced, all others stay.
    """

    def result(batch: pa.RecordBatch, texts: list[bytes], spans: list[list[tuple[int, int, int]]]) -> dict[str, pa.Array]:
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in in_code_points(t, own)] for t, own in zip(texts, spans)]
        return {"secrets": pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))}

    return _scan(docs, "secrets array<struct<kind: string, start: bigint, end: bigint>>", result)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in the place of every secret; other texts and columns stay as they are."""

    def result(batch: pa.RecordBatch, texts: list[bytes], spans: list[list[tuple[int, int, int]]]) -> dict[str, pa.Array]:
        out = []
        for value, text, own in zip(batch["text"], texts, spans):
            parts, done = [], 0
            for a, _, b in own:
                if b > done:
                    parts += [text[done:a], mark.encode() if a >= done else b""]
                    done = b
            out.append((b"".join(parts) + text[done:]).decode() if value.is_valid else None)
        return {"text": pa.array(out, batch["text"].type)}

    return _scan(docs, "text string", result)
