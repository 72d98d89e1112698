"""Licence statements in documents, by a trained classifier.

A logistic regression over words and word pairs, hashed into a sparse vector,
tells statements of each licence family from other text. It learns from statements
put together from the names and phrases below and, for the unknown class, from
paragraphs of the documents themselves. Wherever a name of a family stands in a
paragraph, the words around it are scored, so a paragraph can state several
licences. The score to reach comes from all text without such a name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.decontamination import PUNCTUATION
from jobsight.llm.words import Words, added, chunks, find_words, mix, with_columns

UNKNOWN = "unknown"
#: Families and the names they go by. A statement has all words of one of these in their order.
FAMILIES = {
    "all-rights-reserved": ["all rights reserved", "no part of this work may be reproduced"],
    "apache": ["Apache License", "Apache 2.0", "Apache-2.0"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "redistribution and use in source and binary forms"],
    "cc-by": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0", "Creative Commons Attribution License"],
    "cc-by-nc": ["CC BY-NC", "CC BY-NC-SA", "CC BY-NC-ND", "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0", "Creative Commons Zero", "dedicated to the public domain"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPLv2", "GPLv3", "GPL-3.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1"],
    "mit": ["MIT License", "permission is hereby granted free of charge to any person obtaining a copy"],
    "mpl": ["Mozilla Public License", "MPL 2.0", "MPL-2.0"],
}
BEFORE = ["", "licensed under the", "licensed under", "released under the", "this work is licensed under the", "distributed under the terms of the", "available under the", "copyright the authors"]
AFTER = ["", "version 2.0", "version 3", "4.0", "or any later version", "see the file LICENSE for details"]

#: Words on each side of a name that are scored with it.
AROUND = 4
#: Words of other text that are scored at once.
WINDOW = 12
#: Paragraphs of the documents that the unknown class is learned from, about.
OTHER_PARAGRAPHS = 4_000
#: Share of windows without a name that may score as a family.
FALSE_ALARMS = 0.001
_BITS = np.uint64(64 - 15)


@dataclass
class Ngrams:
    """Hashed words and word pairs: their ids, and where each paragraph's begin (all have one at least)."""

    ids: np.ndarray
    begins: np.ndarray
    counts: np.ndarray


def _ngrams(hashes: np.ndarray, first: np.ndarray) -> Ngrams:
    """Of each word, the word itself and the pair it makes with the one before; a paragraph's first word pairs with a zero."""
    before = np.zeros_like(hashes)
    before[1:] = hashes[:-1]
    counts = np.diff(first)
    before[first[:-1][counts > 0]] = 0
    ids = np.stack([hashes >> _BITS, mix(hashes + before * np.uint64(0x9E3779B97F4A7C15)) >> _BITS], 1).ravel().astype(np.int64)
    return Ngrams(ids, 2 * first[:-1][counts > 0], 2 * counts[counts > 0])


@dataclass
class LicenseModel:
    families: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    least: float

    def chances(self, ngrams: Ngrams) -> np.ndarray:
        """Of each paragraph with words, the chance of every class."""
        sums = np.add.reduceat(self.weights[ngrams.ids], ngrams.begins, axis=0) if len(ngrams.begins) else np.zeros((0, len(self.families)))
        scores = sums / np.sqrt(ngrams.counts)[:, None] + self.intercepts
        chances = np.exp(scores - scores.max(1, keepdims=True))
        return chances / chances.sum(1, keepdims=True)


    def scores(self, ngrams: Ngrams) -> np.ndarray:
        """Of each paragraph with words, the chance of every class if it is that or unknown."""
        chances = self.chances(ngrams)
        return chances / np.maximum(1e-300, chances + chances[:, [self.families.index(UNKNOWN)]])


def _names() -> dict[str, list[tuple[int, ...]]]:
    """The word hashes of each family's names."""
    out = {}
    for family, names in FAMILIES.items():
        words = find_words(pa.array(names), PUNCTUATION)
        out[family] = [tuple(words.hashes[a:b].tolist()) for a, b in zip(words.first, words.first[1:])]
    return out


def _named(words: Words, names: dict[str, list[tuple[int, ...]]]) -> list[tuple[str, int, int, int]]:
    """Family, paragraph, first word and end of every name that stands in a paragraph."""
    hashes, out = words.hashes, []
    for family, own in names.items():
        for name in own:
            at = np.flatnonzero(hashes[: max(0, len(hashes) - len(name) + 1)] == np.uint64(name[0]))
            for k, word in enumerate(name[1:], 1):
                at = at[hashes[at + k] == np.uint64(word)]
            line = np.searchsorted(words.first, at, "right") - 1
            inside = at + len(name) <= words.first[line + 1]
            out += [(family, int(n), int(a), int(a) + len(name)) for n, a in zip(line[inside], at[inside])]
    return out


def _paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts, and the number of lines before each text."""
    lines = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    return pc.list_flatten(lines), np.concatenate([[0], np.cumsum(pc.list_value_length(lines).to_numpy())])


def learn_licenses(docs: DataFrame) -> LicenseModel:
    """Train the classifier; one paragraph each of about OTHER_PARAGRAPHS documents, chosen by their hashes, comes to the driver."""
    spark, names = docs.sparkSession, _names()
    statements = [(family, f"{before} {name} {after}") for family, own in FAMILIES.items() for name in own for before in BEFORE for after in AFTER]
    line = F.element_at(F.split("text", "\n"), F.pmod(F.xxhash64("text", F.lit(1)), F.size(F.split("text", "\n"))).cast("int") + 1)
    share = OTHER_PARAGRAPHS / max(1, docs.count())
    chosen = docs.where(F.col("text").isNotNull() & (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53 < share)).select(line.alias("line"))
    # Of long lines, 2,000 characters from anywhere.
    begin = F.pmod(F.xxhash64("line"), F.greatest(F.char_length("line") - 2_000, F.lit(0)) + 1).cast("int") + 1
    chosen = chosen.select(F.substring("line", begin, F.lit(2_000)).alias("line"))
    others = [(UNKNOWN, r.line) for r in chosen.distinct().orderBy("line").collect()]

    families = sorted({UNKNOWN, *FAMILIES})
    examples = statements + others
    words = find_words(pa.array([text for _, text in examples], pa.large_string()), PUNCTUATION)
    named, rows = {n for _, n, _, _ in _named(words, names)}, []
    for k, ((family, _), a, b) in enumerate(zip(examples, words.first, words.first[1:])):
        own = words.hashes[a:b]
        if a == b or family == UNKNOWN and k in named:
            continue
        if family == UNKNOWN:
            begin = k * 7919 % max(1, len(own) - WINDOW + 1)
            own = own[begin : begin + WINDOW]
        ids, times = np.unique(_ngrams(own, np.array([0, len(own)])).ids, return_counts=True)
        rows.append((float(families.index(family)), SparseVector(1 << 15, ids, times / np.sqrt(2 * len(own)))))
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(1))
    weights = np.zeros((1 << 15, len(families)), np.float32)
    weights[:, : fitted.numClasses] = fitted.coefficientMatrix.toArray().T
    intercepts = np.full(len(families), -np.inf)
    intercepts[: fitted.numClasses] = fitted.interceptVector.toArray()
    model = LicenseModel(families, weights, intercepts, 0.5)
    model.least = max(0.5, _least_score(docs, model))
    return model


def _least_score(docs: DataFrame, model: LicenseModel) -> float:
    """The score that all but FALSE_ALARMS of the windows without a name stay below; only counts of scores come to the driver."""
    shared, names = docs.sparkSession.sparkContext.broadcast(model), _names()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = shared.value, np.zeros(401, np.int64)
        for batch in chunks(batches, "text"):
            words = find_words(_paragraphs(batch["text"])[0], PUNCTUATION)
            place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
            edges = np.append(np.flatnonzero(place % WINDOW == 0), len(words.hashes))
            best = np.delete(model.scores(_ngrams(words.hashes, edges)), model.families.index(UNKNOWN), 1).max(1)
            for _, _, a, b in _named(words, names):
                best[np.searchsorted(edges, a, "right") - 1 : np.searchsorted(edges, b, "left")] = np.nan
            best = np.clip(best[~np.isnan(best)], 1e-12, 1 - 1e-12)
            # In steps of a tenth of the log-odds, which tell scores near 1 apart.
            steps = np.ceil(10 * np.log(best / (1 - best))).clip(-200, 200).astype(np.int64)
            counts += np.bincount(steps + 200, minlength=401)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts) - 200), pa.array(counts[counts > 0])], ["step", "n"])

    steps = sorted((r.step, r.n) for r in docs.select("text").mapInArrow(score, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).collect())
    if not steps:
        return 0.0
    reached = np.cumsum([n for _, n in steps])
    return float(1 / (1 + np.exp(-steps[int(np.searchsorted(reached, (1 - FALSE_ALARMS) * reached[-1]))][0] / 10)))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``docs`` with licenses: an array of family, score and paragraph (the number of the line, from 0),
    one for each family that a paragraph states.

    Only ``text`` is looked at; a null or empty one has none. A column named
    licenses is replaced, all others stay.
    """
    shared, names = docs.sparkSession.sparkContext.broadcast(model), _names()
    kind = pa.list_(pa.struct([("family", pa.string()), ("score", pa.float64()), ("paragraph", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in chunks(batches, "text"):
            lines, before = _paragraphs(batch["text"])
            words = find_words(lines, PUNCTUATION)
            named = _named(words, names)
            around = [words.hashes[max(words.first[n], a - AROUND) : min(words.first[n + 1], b + AROUND)] for _, n, a, b in named]
            scores = model.scores(_ngrams(np.concatenate(around), np.cumsum([0, *map(len, around)]))) if named else []
            best: dict[tuple[int, str], float] = {}
            for (family, line, _, _), own in zip(named, scores):
                best[line, family] = max(best.get((line, family), 0.0), float(own[model.families.index(family)]))
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for (line, family), score in sorted(best.items()):
                if score >= model.least:
                    doc = int(np.searchsorted(before, line, "right")) - 1
                    found[doc].append({"family": family, "score": score, "paragraph": line - int(before[doc])})
            yield with_columns(batch, licenses=pa.array(found, kind))

    return docs.mapInArrow(find, added(docs.schema, "licenses array<struct<family: string, score: double, paragraph: bigint>>"))
