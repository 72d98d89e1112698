"""Phrases and their scores against a plain recount of small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from jobsight.llm import phrases
from jobsight.llm.phrases import collocations


def recount(docs, least, percent, top):
    counts, totals = Counter(), Counter()
    for _, lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        longer = [n for (other, p), n in counts.items() if other == lang and len(p) == 3 > len(phrase) and n >= least and phrase in (p[:2], p[1:])]
        if any(100 * n >= percent * a for n in longer):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    out = []
    for lang in totals:
        for rank, (_, score, a, phrase, l, r) in enumerate(sorted(r for r in rows if r[0] == lang)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("hot", [10, 2000])
def test_phrases_equal_a_recount(spark, monkeypatch, hot):
    monkeypatch.setattr(phrases, "HOT", hot)
    rng = random.Random(5)
    words = ["The", "of", "a", "é", "\x01x", "new", "york", "City", "日本", "b|c", "x" * 300]
    docs = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]) for _ in range(rng.randrange(40)))
        docs.append((i, rng.choice(["en", "e n", None]), text + "new york city"))
    docs += [(1, "en", None), (2, None, ""), (3, "none", None), (4, "en", " .\n"), (5, "en", "hot pair " * 2000)]
    df = spark.createDataFrame(docs, "doc_id long, lang string, text string").withColumnRenamed("doc_id", "n").repartition(5)
    got = sorted(tuple(r) for r in collocations(df, least=10, merged_percent=50, top=60).collect())
    assert got == recount(docs, 10, 50, 60)
    assert len(got) > 100


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
