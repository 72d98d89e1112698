"""Conversations as training texts of limited length, with a mask for what to learn.

A conversation is cut into windows between turns. Prefix sums of the turns' tokens say
in which window each turn is new and whether the next one repeats it as history, so each
turn finds its windows by itself, however long the conversation is. Every window begins
with the system turn. Only what assistants say in new turns is to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens are estimated as words and single other marks, plus a few for the template.
TOKEN, TEMPLATE_TOKENS = r"\w+|[^\w\s]", 4
#: Turns whose tokens are added up together.
TURNS_TOGETHER = 1000


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``, and one more where there are some: ``<\|``. So no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    r"""A role on one line: line breaks as ``\n``, backslashes as ``\s``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with the tokens of their conversation before them; long conversations are added up block by block."""
    order = F.struct("turn", "role", "text")
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts).withColumn("order", order)
    turns = turns.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + TEMPLATE_TOKENS).withColumn("block", F.floor(F.col("turn") / TURNS_TOGETHER))
    earlier = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens"))
    by_block = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.select(
        F.col("conv_id").alias("c"), F.col("block").alias("b"), earlier(by_block).alias("before"), F.sum("tokens").over(Window.partitionBy("conv_id")).alias("total")
    )
    turns = turns.withColumn("start", earlier(Window.partitionBy("conv_id", "block").orderBy("order")))
    turns = turns.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b")))
    return turns.withColumn("start", F.col("start") + F.col("before"))


def chat_windows(turns: DataFrame, budget: int = 2048) -> DataFrame:
    """Format ``conv_id, turn, role, text`` as windows of about ``budget`` tokens at most.

    Returns conv_id, window (from 0), text, loss (the characters to learn, as start and
    end in code points), n_repeated (turns that an earlier window has too: the system
    turn and up to an eighth of the budget as history) and tokens. History is left out
    where it would exceed the budget; a window only exceeds it if turns longer than
    a quarter of it leave no choice, as turns are never cut.

    Turns are ordered by ``turn`` (null first), then role and text, and each row is a
    turn, repeated or not. Null roles and texts are empty. A system turn counts as such
    only at the beginning.
    """
    step, history = budget // 2, budget // 8
    window = F.floor(F.col("start") / step)
    system = (F.col("start") == 0) & (F.col("role") == "system")
    repeated = F.when(F.col("start") >= (window + 1) * step - history, window + 1).otherwise(window)
    last = F.when(system, F.floor(F.col("total") / step)).otherwise(repeated)
    spread = _placed(turns).select("conv_id", "order", "tokens", system.alias("system"), window.alias("own"), F.explode(F.sequence(window, last)).alias("window"))
    turn = F.struct("order", (F.col("own") == F.col("window")).alias("new"), "system", "tokens")
    windows = spread.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns")).where(F.exists("turns", lambda t: t["new"]))
    tokens = lambda turns: F.aggregate(turns, F.lit(0).cast("long"), lambda n, t: n + t["tokens"])
    needed = F.filter("turns", lambda t: t["new"] | t["system"])
    windows = windows.withColumn("turns", F.when(tokens(F.col("turns")) > budget, needed).otherwise(F.col("turns")))

    head = lambda t: F.concat(F.lit(START), _role(t["order"]["role"]), F.lit("\n"))
    shown = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escape(t["order"]["text"]).alias("said"), (t["new"] & (t["order"]["role"] == "assistant")).alias("learn")))
    windows = windows.select("conv_id", "window", shown.alias("shown"), F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_repeated"), tokens(F.col("turns")).alias("tokens"))
    tail = F.lit(END + "\n")
    text = F.array_join(F.transform("shown", lambda s: F.concat(s["head"], s["said"], tail)), "")

    def add(found: Column, s: Column) -> Column:
        begin = found["length"] + F.char_length(s["head"])
        end = begin + F.char_length(s["said"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(END) + 1).alias("length"), F.when(s["learn"], F.concat(found["loss"], span)).otherwise(found["loss"]).alias("loss"))

    none = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return windows.select("conv_id", "window", text.alias("text"), F.aggregate("shown", none, add)["loss"].alias("loss"), "n_repeated", "tokens")


def read_turns(windows: DataFrame) -> DataFrame:
    """``conv_id, window, place, role, text`` of each turn in the window where it is new, read from the formatted texts."""
    turns = F.slice(F.split("text", r"<\|im_start\|>"), F.col("n_repeated") + 2, F.greatest(F.char_length("text"), F.lit(1)))
    shown = F.col("shown")
    role = F.substring_index(shown, "\n", 1)
    said = F.substring(shown, F.char_length(role) + 2, F.char_length(shown) - F.char_length(role) - len(END) - 2)
    found = windows.select("conv_id", "window", F.posexplode(turns).alias("place", "shown"))
    return found.select("conv_id", "window", "place", _read_role(role).alias("role"), unescape(said).alias("text"))


def learned_text(text: Column, loss: Column) -> Column:
    """What the mask leaves of a window's text, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(text, s["start"] + 1, s["end"] - s["start"]))), "")
