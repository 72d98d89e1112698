"""Phrases whose words stand together more often than chance would have it.

Texts are read as walks through a weighted de Bruijn graph. Its edges are the longest
phrases counted, three words each, and lead from the node of the first two words to
that of the last two. Only edges are counted in the texts. A node's count is what
flows out of it: its edges and the pieces of text that end there. A word's count
follows from its nodes in the same way. Where half or more of what passes a node
takes one edge, above all on paths without any branch, the node is merged into it:
the shorter phrase says nothing that the longer one does not.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.llm.words import byte_set, chunks, find_words, mix
from jobsight.session import reliable_checkpoint

#: Bytes that end a piece of text, and bytes between words.
PIECE_ENDS = byte_set((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
BLANKS = byte_set((0x20, 0x20), (0x09, 0x09))
#: About so many documents show which words begin too many edges for one task: more than one in HOT of all.
SAMPLED_DOCUMENTS, HOT = 10_000, 2000
#: Tasks that choose among a language's candidates.
CHOOSERS = 64

EDGES = "place int, spread int, lang string, phrases string, counts array<long>"
#: Phrases are dealt to so many places; at most as many tasks can count them.
PLACES = 4096
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _slices(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given slices one after another, and the offsets between them."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], lengths)], offsets


class _Walk:
    """The phrase of up to three words that begins at each word of a chunk; equal ones once, with their count."""

    def __init__(self, chunk: pa.RecordBatch) -> None:
        self.words = words = find_words(chunk["text"], PIECE_ENDS | BLANKS)
        n = len(words.hashes)
        text = np.repeat(np.arange(chunk.num_rows), np.diff(words.first))
        ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[words.data], dtype=np.int64)])[words.begins]
        goes_on = np.zeros(n + 1, bool)
        goes_on[: n - 1] = (text[1:] == text[:-1]) & (ends[1:] == ends[:-1])
        length = 1 + goes_on[:n] * (1 + goes_on[1:])
        langs = chunk["lang"].dictionary_encode()
        lang = langs.indices.to_numpy()[text]
        self.langs, self.totals = langs.dictionary, np.bincount(lang, minlength=len(langs.dictionary))
        seeds = np.array([zlib.crc32(name.encode()) for name in langs.dictionary.to_pylist()], np.uint64)
        following = np.concatenate([words.hashes, np.zeros(2, np.uint64)])
        prefixes = [mix(seeds[lang] + words.hashes)]
        for k in (1, 2):
            prefixes.append(mix(prefixes[-1] * _FACTOR + np.where(length > k, following[k : n + k], np.uint64(0))))
        _, self.first, self.counts = np.unique(prefixes[2], return_index=True, return_counts=True)
        self.prefixes = [p[self.first] for p in prefixes]
        self.lang, self.length = lang[self.first], length[self.first]

    def phrases(self) -> pa.Array:
        """Their words with one blank between them, whatever stood there."""
        words = self.words
        spaced, starts = _slices(np.append(words.data, np.uint8(0)), words.begins, words.ends - words.begins + 1)
        spaced[starts[1:] - 1] = 0x20
        begins = starts[self.first]
        data, offsets = _slices(spaced, begins, starts[self.first + self.length] - begins - 1)
        return pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _walks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Walk]:
    for chunk in chunks(batches, "text"):
        walk = _Walk(chunk)
        if len(walk.first):
            yield walk


def _loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many edges begin with each word and each two words, as hashes; null for all edges."""
    for walk in _walks(batches):
        prefixes, counts = np.unique(np.concatenate(walk.prefixes[:2]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([*prefixes.view(np.int64).tolist(), None], pa.int64()), pa.array([*counts.tolist(), len(walk.first)])], ["prefix", "n"])


def _edges(batches: Iterator[pa.RecordBatch], hot: np.ndarray, places: int) -> Iterator[pa.RecordBatch]:
    """The edges of the graph, and the ends of pieces as edges of fewer words, one row per place and language.

    ``place`` keeps all phrases with the same first word together. If that word is
    ``hot``, two words decide, or three if both are; ``spread`` tells how many words' own
    counts are thus spread over places. Phrases are joined by line breaks, in order, so
    that they take little room. A row with an empty phrase counts all words of a language.
    """
    for walk in _walks(batches):
        spread = np.isin(walk.prefixes[0], hot).astype(np.int64)
        spread += spread * np.isin(walk.prefixes[1], hot)
        place = (np.choose(spread, walk.prefixes) >> np.uint64(20)) % np.uint64(places)
        phrases, n = walk.phrases(), len(walk.first)
        # Phrases that begin alike stand together, then row by row.
        order = np.lexsort([walk.prefixes[1], walk.prefixes[0], walk.lang, spread, place])
        row = np.stack([place.astype(np.int64), spread, walk.lang])[:, order]
        begins = np.flatnonzero(np.concatenate([[True], (row[:, 1:] != row[:, :-1]).any(axis=0)]))
        offsets = pa.array(np.append(begins, n), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, phrases.take(pa.array(order))), "\n")
        counts = pa.ListArray.from_arrays(offsets, pa.array(walk.counts[order]))
        place, spread, lang = row[:, begins]
        names = ["place", "spread", "lang", "phrases", "counts"]
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(spread, pa.int32()), walk.langs.take(pa.array(lang)), joined, counts], names)
        langs = len(walk.langs)
        anywhere, none = pa.array(np.full(langs, place[0]), pa.int32()), pa.array(np.zeros(langs), pa.int32())
        totals = pa.ListArray.from_arrays(pa.array(np.arange(langs + 1), pa.int32()), pa.array(walk.totals))
        yield pa.RecordBatch.from_arrays([anywhere, none, walk.langs, pa.array([""] * langs), totals], names)


def _hot_prefixes(texts: DataFrame) -> np.ndarray:
    """Hashes of words and pairs of words with which over one in HOT edges of a sample begin; they only steer who counts what."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(texts.count(), 1))
    loads = texts.sample(share, seed=1).mapInArrow(_loads, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    top = loads.orderBy(F.col("prefix").isNotNull(), F.col("n").desc()).limit(2 * HOT + 1).collect()
    return np.array([r.prefix for r in top[1:] if r.n * HOT > top[0].n], np.int64).view(np.uint64)


def phrase_counts(docs: DataFrame, least: int = 10, places: int = PLACES) -> DataFrame:
    """``lang, phrase, n`` of all phrases of one to three words that occur ``least`` times; the empty phrase counts all words."""
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    # As many partitions as set: merged ones would not fit into memory.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = texts.mapInArrow(partial(_edges, hot=_hot_prefixes(texts), places=places), EDGES).repartition(partitions, "place")
    edges = edges.select("place", "spread", "lang", F.explode(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("n"))).alias("e"))
    nodes = F.array_distinct(F.array(F.substring_index("e.phrase", " ", 1), F.substring_index("e.phrase", " ", 2), "e.phrase"))
    flows = edges.select("place", "spread", "lang", F.explode(nodes).alias("phrase"), "e.n").groupBy("place", "spread", "lang", "phrase").agg(F.sum("n").alias("n"))
    partly = (F.col("phrase") == "") | ((F.col("spread") > 0) & (F.size(F.split("phrase", " ")) <= F.col("spread")))
    counts = flows.where((F.col("n") >= least) | partly).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 10, merged_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two or three words that stand together most firmly.

    Words are split at blanks and tabs, after A-Z have been lower-cased; phrases do
    not reach across line breaks and ``. , ; : ! ?``. A phrase that occurs a times is cut
    into the two parts, with l and r occurrences, that give the lowest score
    1,000,000 a a / (l r), rounded down; of equal cuts the first counts. Left out are
    phrases with under ``least`` occurrences and those of which ``merged_percent`` or more
    stand within one longer phrase.

    Returns lang (``und`` for null), rank, phrase, a, l, r, n (all words of the
    language) and score, ordered by score, a and phrase. Null and empty texts have no
    words; every row of ``docs`` counts, repeated or not; other columns are ignored.
    """
    counts = reliable_checkpoint(phrase_counts(docs, least))
    phrases = counts.where("phrase LIKE '% %'").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, char_length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(CAST(a AS DECIMAL(19, 0)) * CAST(a AS DECIMAL(19, 0)) * 1000000) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    longer = phrases.where("phrase LIKE '% % %'").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < merged_percent * F.col("a")))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", (F.xxhash64("phrase") % CHOOSERS).alias("chooser"))
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    for group in (["lang", "chooser"], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", "n")
    return kept.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
