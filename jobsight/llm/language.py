"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to three bytes deep, holds how
often each byte followed. A byte that a context has not seen is coded by an
escape and the next shorter context. The counts stay as learned, so every text
has one exact code length in each language; the shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.words import LOWER, added, byte_set, chunks, runs, text_bytes, with_columns

UNKNOWN = "und"
#: Labelled documents that each language is learned from, at most.
DOCUMENTS_PER_LANGUAGE = 400
#: Different bytes that are told apart; rarer ones share symbol 0, which also precedes every text.
SYMBOLS = 64
DEPTH = 3
#: A text is in none of the learned languages if it is so many times as strange as nine tenths of the labelled texts.
STRANGE = 2.5
_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LETTERS_AND_DIGITS = _LETTERS | byte_set((0x30, 0x39))


def _symbols(data: np.ndarray, offsets: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols with DEPTH zeros before each, and where each text then begins."""
    lengths = np.diff(offsets)
    pads = DEPTH * np.arange(1, len(lengths) + 1)
    out = np.zeros(len(data) + DEPTH * len(lengths), np.int32)
    out[np.arange(len(data)) + np.repeat(pads, lengths)] = symbol[LOWER[data]]
    return out, offsets[:-1] + pads


@dataclass
class ContextTrees:
    """``row`` numbers the contexts; ``bits[language, row * SYMBOLS + symbol]`` is a code length."""

    languages: list[str]
    symbol: np.ndarray
    row: np.ndarray
    bits: np.ndarray

    @classmethod
    def learn(cls, texts: dict[str, list[str]]) -> ContextTrees:
        if not texts:
            return cls([], np.zeros(256, np.int32), np.zeros(SYMBOLS**DEPTH, np.int32), np.zeros((0, SYMBOLS), np.float32))
        columns = {name: text_bytes(pa.array(found, pa.large_string())) for name, found in sorted(texts.items())}
        share = sum(np.bincount(LOWER[data], minlength=256) / max(1, len(data)) for data, _ in columns.values())
        symbol = np.zeros(256, np.int32)
        symbol[np.argsort(-share, kind="stable")[: SYMBOLS - 1]] = np.arange(1, SYMBOLS)
        coded = []
        for data, offsets in columns.values():
            s, begins = _symbols(data, offsets, symbol)
            at = np.arange(len(data)) + np.repeat(begins - offsets[:-1], np.diff(offsets))
            coded.append((s[at - 3] * SYMBOLS**2 + s[at - 2] * SYMBOLS + s[at - 1], s[at]))

        # Contexts of three symbols that no language has share the row of their last two.
        seen = np.unique(np.concatenate([context for context, _ in coded]))
        row = np.arange(SYMBOLS**3, dtype=np.int32) % SYMBOLS**2
        row[seen] = SYMBOLS**2 + np.arange(len(seen))
        bits = np.empty((len(coded), (SYMBOLS**2 + len(seen)) * SYMBOLS), np.float32)
        for k, (context, following) in enumerate(coded):
            chance = np.full((1, SYMBOLS), 1 / SYMBOLS)
            for depth in range(3):
                counts = np.bincount(context % SYMBOLS**depth * SYMBOLS + following, minlength=SYMBOLS ** (depth + 1))
                chance = _escape(counts.reshape(-1, SYMBOLS), chance[np.arange(SYMBOLS**depth) % len(chance)])
            counts = np.bincount((row[context] - SYMBOLS**2) * SYMBOLS + following, minlength=len(seen) * SYMBOLS)
            deepest = _escape(counts.reshape(-1, SYMBOLS), chance[seen % SYMBOLS**2])
            bits[k] = -np.log2(np.concatenate([chance, deepest])).ravel()
        return cls(list(columns), symbol, row, bits)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language, as (languages, texts)."""
        s, begins = _symbols(data, offsets, self.symbol)
        out = np.zeros((len(self.languages), len(begins)))
        full = np.diff(offsets) > 0
        if full.any():
            context = s[:-3] * SYMBOLS**2 + s[1:-2] * SYMBOLS + s[2:-1]
            at = self.row[context] * SYMBOLS + s[3:]
            # Sums from a text's first byte to its last, and over the zeros between, which are left out.
            edges = np.stack([begins[full], begins[full] + np.diff(offsets)[full]], 1).ravel() - DEPTH
            for k in range(len(self.languages)):
                out[k, full] = np.add.reduceat(np.append(self.bits[k][at], np.float32(0)), edges, dtype=np.float64)[::2]
        return out

    def strangeness(self, data: np.ndarray, offsets: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Bits per byte of each text's median word in its language, less for few words, which tell little.

        Words have a letter. Keys and the like in a text so count no more than other
        words; numbers and marks, as in tables, do not count. NaN without words.
        """
        s, begins = _symbols(data, offsets, self.symbol)
        at = np.arange(len(data)) + np.repeat(begins - offsets[:-1], np.diff(offsets))
        place = self.row[s[at - 3] * SYMBOLS**2 + s[at - 2] * SYMBOLS + s[at - 1]] * SYMBOLS + s[at]
        sums = np.append(0, np.cumsum(self.bits[np.repeat(language, np.diff(offsets)), place], dtype=np.float64))
        first, end = runs(data, offsets, _LETTERS_AND_DIGITS)
        letters = np.append(0, np.cumsum(_LETTERS[data]))
        first, end = first[letters[end] > letters[first]], end[letters[end] > letters[first]]
        bits, text = (sums[end] - sums[first]) / (end - first), np.searchsorted(offsets, first, "right") - 1
        words = np.bincount(text, minlength=len(begins))
        middle, some = np.cumsum(words) - words + (words - 1) // 2, words > 0
        out = np.full(len(begins), np.nan)
        out[some] = bits[np.lexsort((bits, text))][middle[some]] / (1 + 1 / np.sqrt(words[some]))
        return out


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances in contexts with these counts; the number of different symbols seen weighs the escape."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    return np.where(total == 0, shorter, np.where(counts > 0, counts, kinds * shorter) / np.maximum(1, total + kinds))


def learn_languages(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ContextTrees:
    """Context trees from whole labelled texts.

    ``labelled`` has doc_id, text and lang; rows with a null among them are
    ignored. Of a language with more than ``per_language`` documents, those with
    the smallest hashes of doc_id are used; half as many again at most come to the
    driver, on average.
    """
    labelled = labelled.where("lang is not null and doc_id is not null")
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    # Half as many again as needed, so that chance doesn't leave too few.
    shares = {r.lang: 1.5 * per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return ContextTrees.learn({})
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    texts: dict[str, list[str]] = {}
    for lang, _, _, text in sorted(labelled.where(F.col("text").isNotNull() & (drawn < share)).select("lang", drawn, "doc_id", "text").collect()):
        if len(own := texts.setdefault(lang, [])) < per_language:
            own.append(text)
    return ContextTrees.learn(texts)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with lang_pred, one of the learned languages, and score, its posterior chance.

    Only ``text`` is looked at. A text that is null or has no letter gets "und"
    and score 0, as do all where no language was learned. Columns of these two
    names are replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            known = np.array([has_letter(t.as_py()) for t in batch["text"]], bool)
            names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if shared.value.languages and known.any():
                bits = shared.value.code_lengths(*text_bytes(batch["text"]))
                best = bits.argmin(0)
                chance = 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)
                names[known] = np.array(shared.value.languages, object)[best[known]]
                score[known] = chance[known]
            yield with_columns(batch, lang_pred=pa.array(names, pa.string()), score=pa.array(score, pa.float64()))

    return docs.mapInArrow(predict, added(docs.schema, "lang_pred string, score double"))


def in_learned_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages; where none was learned, all with a letter.

    ``docs`` has text and lang. Noise and other languages are told by their
    strangeness: more than STRANGE times that of nine tenths of all texts which
    are labelled with the same language.
    """
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            best = shared.value.code_lengths(data, offsets).argmin(0)
            strange = shared.value.strangeness(data, offsets, best)
            strange[[not has_letter(t.as_py()) for t in batch["text"]]] = np.nan
            yield with_columns(batch, _language=pa.array(np.array(shared.value.languages, object)[best], pa.string()), _strange=pa.array(strange, pa.float64(), from_pandas=True))

    def judged(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(judge, added(rows.schema, "_language string, _strange double")).where("_strange is not null")

    # Counted in steps of a twentieth of a bit, so only counts come to the driver.
    steps = judged(docs.select("text", "lang")).where("lang = _language").groupBy("lang", F.ceil(F.col("_strange") * 20).alias("step")).count().collect()
    limit = F.lit(float("inf"))
    for lang in {r.lang for r in steps}:
        own = sorted((r.step, r["count"]) for r in steps if r.lang == lang)
        reached = np.cumsum([n for _, n in own])
        usual = own[int(np.searchsorted(reached, 0.9 * reached[-1]))][0] / 20
        limit = F.when(F.col("_language") == lang, STRANGE * usual).otherwise(limit)
    return judged(docs).where(F.col("_strange") <= limit).select(docs.columns)
