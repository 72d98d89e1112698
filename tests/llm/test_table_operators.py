"""Shards, archives, URL rules, packing, vectors and the pipeline on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from jobsight.llm import queries, sharding, similar_vectors
from jobsight.llm.packing import encode, pack_documents, plan_packing
from jobsight.llm.sharding import hypergeometric, shuffle_into_shards
from jobsight.llm.url_rules import judge_urls
from jobsight.llm.web_archive import read_archive, write_archive
from jobsight.session import fresh_path

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("good, rest, sample", [(5, 7, 4), (300, 5000, 400), (1, 99, 50), (2, 1, 2), (10, 10, 20)])
def test_hypergeometric_draws(spark, good, rest, sample):
    n = [F.lit(x).cast("long") for x in (good, rest, sample)]
    drawn = np.array([r.k for r in spark.range(4000).select(hypergeometric(*n, F.col("id")).alias("k")).collect()])
    share = good / (good + rest)
    variance = sample * share * (1 - share) * (good + rest - sample) / (good + rest - 1)
    assert drawn.min() >= max(0, sample - rest) and drawn.max() <= min(good, sample)
    assert abs(drawn.mean() - sample * share) <= 5 * (variance / 4000) ** 0.5
    assert abs(drawn.var() - variance) <= 0.15 * variance


@pytest.mark.parametrize("parts_per_row, rows_per_block", [(256, 200_000), (2, 20)])
def test_shards_have_exact_sizes_and_gapless_slots(spark, monkeypatch, parts_per_row, rows_per_block):
    monkeypatch.setattr(sharding, "PARTS_PER_ROW", parts_per_row)
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", rows_per_block)
    rows = spark.range(0, 1003, 1, 7).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"), F.lit("x").alias("slot"))
    slots = defaultdict(list)
    got = shuffle_into_shards(rows, 5).collect()
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [200, 200, 201, 201, 201]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.id for r in got if r.id is not None) == [k for k in range(1003) if k % 3]


def test_shards_of_few_rows(spark):
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(spark.range(2), 4).collect()) == [(0, 0), (1, 0)]
    assert shuffle_into_shards(spark.range(0), 4).count() == 0


def test_archive_round_trip(spark):
    pages = [(3, "http://a/", "same"), (1, "http://b/\r\nX: y", "same"), (2, None, None), (9, "u", ""), (4, "ü", "ä\r\n\r\nWARC-Type: revisit"), (None, "n", "same"), (1, "http://b/", "same")]
    path = fresh_path(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0)), path)
    got = read_archive(spark, path).collect()
    assert len(got) == len(pages) and spark.read.parquet(f"{path}/payloads").count() == 3
    html = {page: (text or "").encode() for page, _, text in pages}
    first = {1: None, 3: 1, None: 1, 2: None, 9: 2, 4: None}
    for r in got:
        payload = html[r.page_id]
        assert (bytes(r.payload), r.payload_bytes) == (payload, len(payload))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == ("revisit" if first[r.page_id] else "response", first[r.page_id])
        header, _, block = bytes(r.record).partition(b"\r\n\r\n")
        length = int(header.rpartition(b"Content-Length: ")[2])
        assert len(block) == length + 4 and block.endswith((payload if r.record_type == "response" else b"") + b"\r\n\r\n")
        assert b"\nX: y" not in header


def test_damaged_payloads_are_noticed(spark):
    path = fresh_path(spark, "archive-test")
    write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), path)
    damaged = spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"other")).collect()
    spark.createDataFrame(damaged, "digest string, first_id long, payload binary, n_bytes long, sha1 string").write.mode("append").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, path).collect()


def test_url_rules(spark):
    rules = [("org/", "allow", 1), ("a.org/x", "block", 1), ("a.org/x/y", "allow", 1), ("*bad*/", "block", 0), ("q.net", "block", 1), ("c+.net/", "block", 1), (None, "block", 1)]
    urls = {
        "http://b.org/": ("org/", "allow"),
        "http://b.org": (None, "allow"),
        "https://s.A.org/xyz?org/": ("a.org/x", "block"),
        "https://a.org/x/yes": ("a.org/x/y", "allow"),
        "https://aa.org/x/yes": ("org/", "allow"),
        "http://very-bad-site.com/org/": ("*bad*/", "block"),
        "http://q.net/#a": ("q.net", "block"),
        "http://cc.net/": (None, "allow"),
        "no scheme a.org/x": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
    }
    pages = [(k, u, "x") for k, u in enumerate(urls)] + [(1, "http://b.org", "y"), (None, "http://b.org/", "y")]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, rule string"), spark.createDataFrame(rules, "rule string, verdict string, rank int")).collect()
    want = [(k, *urls[u]) for k, u, _ in pages]
    assert sorted(map(str, ((r.page_id, r.rule, r.verdict) for r in got))) == sorted(map(str, want))
    assert {(r.host, r.path) for r in got if r.page_id == 2} == {("s.a.org", "/xyz")}


def test_unwanted_sites_are_blocked_by_kind_of_name(spark, tmp_path):
    # Made-up addresses.
    blocked = ["https://grandcasino24.test", "http://www.spam-mill.test/a", "https://adult-films.test?x=1", "https://m.buy-pills-now.test/", "http://ads.news.test/b"]
    allowed = ["https://news.test/casino/closes", "https://alphabets.test/", "http://antispam.test", "https://essex.test/pills", "https://downloads.test/ads-1"]
    pages = [(k, url) for k, url in enumerate(blocked + allowed)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.verdict for r in queries.page_url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {k: "block" if url in blocked else "allow" for k, url in pages}


def test_token_ids_equal_those_of_the_tokenizers_library():
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x85", "\xa0", "　", "\x1c", "a", "Ab", "'s", "1", "٣", "é", "中", "🙂", "<|endoftext|>", "-", "\x00", "é"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(2000)] + [" " * 1_000_000]
    for text in texts:
        assert np.frombuffer(encode(definition, text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_documents(spark):
    rng = random.Random(5)
    docs = [(k, " ".join(rng.choice(["one", "two", "three"]) for _ in range(rng.randrange(120)))) for k in range(300)] + [(900, None), (901, ""), (5, "again"), (5, "again")]
    got = pack_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("length", F.lit("x")), TOKENIZER, 64).collect()
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    ids = {k: encode(definition, t or "") + bytes(4) for k, t in docs}
    own, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        own[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in got) == sum(len(encode(definition, t or "")) // 4 + 1 for _, t in docs)
    for doc, pieces in own.items():
        assert doc == 5 or [p.start for p in sorted(pieces)] == list(np.cumsum([0, *(p.length for p in sorted(pieces)[:-1])]))
        assert all(p.length == 64 for p in pieces if p.piece > 0)
        assert doc == 5 or all(p.ids_crc32 == zlib.crc32(ids[doc][4 * p.start : 4 * (p.start + p.length)]) for p in pieces)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= first_fit_decreasing([r.length for r in got], 64)


def first_fit_decreasing(lengths, capacity):
    """The number of sequences that the common heuristic takes."""
    bins = []
    for length in sorted(lengths, reverse=True):
        k = next((k for k, left in enumerate(bins) if left >= length), None)
        if k is None:
            bins.append(capacity - length)
        else:
            bins[k] -= length
    return len(bins)


def fewest_bins(lengths, capacity):
    """The fewest sequences, by exhaustive search over bins without symmetric repeats."""
    best = len(lengths)

    def place(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(lengths):
            best = len(bins)
            return
        for b in {left: i for i, left in enumerate(bins) if left >= lengths[k]}.values():
            place(k + 1, [left - lengths[k] * (i == b) for i, left in enumerate(bins)])
        place(k + 1, [*bins, capacity - lengths[k]])

    place(0, [])
    return best


def test_planned_packings_are_near_the_best():
    rng, extra = random.Random(7), 0
    for _ in range(60):
        lengths = sorted((rng.randrange(3, 21) for _ in range(9)), reverse=True)
        plan = plan_packing(np.bincount(lengths, minlength=21))
        used = {s for _, _, n, first, _ in plan for s in range(first, first + n)}
        extra += len(used) - fewest_bins(lengths, 20)
    assert extra <= 3


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TILE", 50)
    monkeypatch.setattr(similar_vectors, "VISITORS", 70)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16))
    for k in range(300, 700):  # near copies, 200 of them of one vector
        x[k] = x[k % 100 if k < 500 else 7] * rng.uniform(0.5, 3) + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.3])
    x[700:760] = x[7]
    rows = [(k, v.tolist(), k % 3) for k, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(spark.createDataFrame(rows + [(2000 + k, v, 0) for k, v in enumerate(odd)], "vec_id long, embedding array<double>, kept int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    found = sum(got[k].n_links for k in range(1500))
    assert 0.95 * near.sum() <= found <= near.sum()
    assert all(got[k].n_links <= near[k].sum() for k in range(1500))
    assert len({got[k].component_id for k in range(700, 760)}) == 1 and got[700].component_id == got[7].component_id
    assert [(got[2000 + k].n_links, got[2000 + k].component_id) for k in range(7)] == [(0, 2000), (0, 2001), (0, 2002), (0, 2003), (0, 2004), (1, 2005), (1, 2005)]


def test_no_vectors(spark):
    assert similar_vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        path = fresh_path(spark, "pipeline-test")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.8 * sizes[0]
    assert docs.where("text rlike 'token = \"[0-9a-f]{40}'").count() == 0


def test_pipeline_stages_take_empty_tables(spark, small_dir):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert [stage(spark, empty, small_dir).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


@pytest.mark.parametrize("name", ["document_languages", "document_secrets", "document_shards", "page_archive", "page_url_verdicts", "document_packing", "document_licenses", "vector_near_duplicates"])
def test_queries_return_every_row(spark, small_dir, name):
    key = {"page": "pages", "vector": "embeddings"}.get(name.split("_")[0], "documents")
    column = {"pages": "page_id", "embeddings": "vec_id", "documents": "doc_id"}[key]
    want = {r[0] for r in spark.read.parquet(f"{small_dir}/{key}.parquet").select(column).collect()}
    assert {r[0] for r in getattr(queries, name)(spark, small_dir).select(column).collect()} == want


def test_whole_documents_are_put_into_shards(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "ünï"), (2, None), (3, "a")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    shuffled = []
    monkeypatch.setattr(queries, "shuffle_into_shards", lambda rows, n: shuffled.append(rows.columns) or shuffle_into_shards(rows, n))
    assert {r.doc_id: r.size for r in queries.document_shards(spark, str(tmp_path)).collect()} == {1: 6, 2: 1, 3: 2}
    assert shuffled == [["doc_id", "text"]]
