"""Chat windows of small made-up conversations, read back and checked turn by turn."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from jobsight.llm import chat
from jobsight.llm.chat import chat_windows, escape, learned_text, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, window string"
ODD = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|im_end|>", "<", "|", "\\", "<<||", "\n", "é", "日本 ", "word ", "$1 ", ""]


def made_up_turns(rng):
    rows = []
    for conv in range(12):
        n = rng.choice([1, 2, 7, 60])
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * n
        for turn, role in enumerate(roles):
            text = "".join(rng.choice(ODD) for _ in range(rng.choice([0, 3, 30]))) if rng.random() < 0.97 else None
            rows.append((conv, turn, role, text, None))
    return rows + [(99, None, "a\\n\nb", "x", None), (99, 1, None, None, None), (None, 1, "assistant", "no id", None), (77, 5, "assistant", "twice", None), (77, 5, "assistant", "twice", None)]


@pytest.mark.parametrize("budget, together", [(64, 7), (2048, 1000)])
def test_every_turn_is_new_once_and_learned_once(spark, monkeypatch, budget, together):
    monkeypatch.setattr(chat, "TURNS_TOGETHER", together)
    rows = made_up_turns(random.Random(4))
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA).repartition(4), budget).withColumn("learned", learned_text(F.col("text"), F.col("loss"))).cache()
    want, got, learned = {}, {}, {}
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0)):
        want.setdefault(conv, []).append((role or "", text or ""))
    for r in read_turns(windows).orderBy("window", "place").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == want
    for w in windows.orderBy("window").collect():
        learned[w.conv_id] = learned.get(w.conv_id, "") + w.learned
        shown = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", w.text, re.S)
        tokens = [4 + len(re.findall(r"[A-Za-z0-9_]+|[^A-Za-z0-9_\s]", text.replace("<\\", "<", text.count("<\\")))) for _, text in shown]
        assert "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in shown) == w.text
        if want[w.conv_id][0][0] == "system":
            assert shown[0][0] == "system"
        assert w.tokens <= budget or max(tokens) > budget // 4
    assert learned == {conv: "".join(t for role, t in turns if role == "assistant") for conv, turns in want.items()}
    if budget == 64:
        assert windows.where("window > 0 AND n_repeated > 1").count() > 0


def test_escaped_texts_hold_no_control_string_and_come_back(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(ODD) for _ in range(8)) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("escaped"))
    for r in df.withColumn("back", unescape(F.col("escaped"))).collect():
        assert "<|" not in r.escaped and r.back == r.text


def test_no_turns_give_no_windows(spark):
    assert chat_windows(spark.createDataFrame([], SCHEMA)).count() == 0
