"""Manifests of small made-up tables against a plain recomputation of the whole tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from jobsight.llm import manifest as M

SCHEMA = "doc_id long, lang string, text string, proof int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(leaves):
    """The root, and each leaf's siblings."""
    paths, groups, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        for i, group in enumerate(groups):
            for member in group:
                paths[member] += [level[i ^ 1]] if i ^ 1 < len(level) else []
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
        level = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return level[0], paths


def recomputed(rows):
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf(r) for r in sorted(r for r in rows if r[1] == lang)]) for lang in langs]
    root, above = tree([t[0] for t in trees])
    out = {}
    for lang, (subroot, paths), top in zip(langs, trees, above):
        for row, path in zip(sorted(r for r in rows if r[1] == lang), paths):
            out[row[0]] = leaf(row), subroot, root, sha("".join(path + top))
    return out


@pytest.mark.parametrize("levels, sizes", [(2, [1, 2, 3, 37, 64, 5]), (12, [70]), (3, [1]), (1, [9, 8])])
def test_manifest_equals_a_recomputation_and_finds_changes(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(M, "LEVELS", levels)
    langs = [None, "", "de", "é", "zz", "a b"]
    ids = random.Random(2).sample(range(-500, 5000), sum(sizes))
    names = [lang for lang, n in zip(langs, sizes) for _ in range(n)]
    rows = [(i, lang, None if i % 5 == 0 else f"text é {i}", None) for i, lang in zip(ids, names)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    manifest = M.build_manifest(docs, "doc_id", ["doc_id", "lang", "text"], "lang")
    got = {r[0]: tuple(r)[1:] for r in manifest.select("doc_id", "leaf", "subroot", "root", M.siblings_digest(F.col("proof"))).collect()}
    assert got == recomputed(rows)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    found = {r.doc_id: r for r in M.verify_documents(changed.where("doc_id % 7 <> 0"), manifest, "doc_id", ["doc_id", "lang", "text"]).collect()}
    assert {i: r.verified for i, r in found.items()} == {i: i % 7 != 0 and (i % 3 != 0 or i % 5 == 0) for i in ids}
    assert all((r.folded_root is None) == (i % 7 == 0) for i, r in found.items())


def test_repeated_rows_and_empty_tables(spark):
    same = spark.createDataFrame([(1, "en", "a", None)] * 3 + [(None, None, None, None)], SCHEMA)
    manifest = M.build_manifest(same, "doc_id", ["text"], "lang").collect()
    assert len(manifest) == 4 and len({r.root for r in manifest}) == 1
    assert M.build_manifest(same.limit(0), "doc_id", ["text"], "lang").count() == 0
