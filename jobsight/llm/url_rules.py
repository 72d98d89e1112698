"""Allow and block rules for URLs, found by their rarest literal token.

A rule is a host and the beginning of a path, such as ``example.org/en/``, or a
host alone; it also fits all subdomains. ``*`` stands for any characters, in a
host alone for any of the host. Of the words that must stand whole in every URL
that a rule fits, and the pieces of four characters that its host must have, the
one that the fewest URLs have is the rule's token. A URL's own words and pieces
fetch the rules to try, so a regular expression runs only for rules that have a
token in common with the URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Copies of the rule index: URLs with a frequent word are spread over as many keys.
SPREAD = 8
#: Characters of the pieces by which a rule like ``*name*`` is found.
PIECE = 4


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no "://".

    The host goes from "://" to the next "/", "?", "#" or the end, with A-Z
    lower-cased; the path from there to "?", "#" or the end.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring(url, F.instr(url, "://") + 3, F.length(url)), "#", 1)).otherwise("")
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.substring_index(rest, "/", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.substring(rest, F.length(host) + 1, F.length(rest))


def _words(text: Column) -> Column:
    """The distinct words of a host and path, and an empty one that all texts have."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(text, r"[./-]+")))


def _pieces(host: Column) -> Column:
    """All runs of PIECE characters; the whole host if it is shorter."""
    last = F.greatest(F.length(host) - (PIECE - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda k: F.substring(host, k, F.lit(PIECE)))


def _tokens(host: Column, path: Column) -> Column:
    return F.array_union(_words(F.concat(host, path)), _pieces(host))


def _whole_words(rule: Column) -> Column:
    """Words that every URL has which the rule fits: not next to a ``*``, nor where the path may go on."""
    return F.filter(_words(F.regexp_replace(rule, r"[^./-]*$", "")), lambda word: ~word.contains("*"))


def _rule_tokens(rule: Column) -> Column:
    """What every URL has that the rule fits; only in a host alone is it certain that pieces stand in the URL's host."""
    pieces = F.filter(_pieces(rule), lambda piece: ~piece.contains("*") & (F.length(piece) == PIECE))
    return F.when(F.contains(rule, F.lit("/")), _whole_words(rule)).otherwise(F.array_union(_whole_words(F.concat(rule, F.lit("/"))), pieces))


def _pattern(rule: Column) -> Column:
    literal = F.regexp_replace(rule, r"([!-)+-/:-@\[-`{-~])", r"\\$1")
    whole_host = F.concat(F.regexp_replace(literal, r"\*", "[^/]*"), F.lit("(?:/|$)"))
    return F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.when(F.contains(rule, F.lit("/")), F.regexp_replace(literal, r"\*", ".*")).otherwise(whole_host))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that fits each URL best, and its verdict.

    ``pages`` has ``page_id`` (long) and ``url``; ``rules`` has ``rule``,
    ``verdict`` and ``rank`` (int). Other columns are ignored, as are rules with
    a null. A rule without a slash fits the whole host, with any path or none. Returns
    for each row page_id, host, path, rule, rank and verdict. Of the rules that fit,
    the highest rank wins, then the longest rule, then the last by letters. If
    none fits, rule and rank are null and the verdict is ``default``.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.select("rule", "verdict", "rank").dropna().distinct()

    words = rules.select("rule", F.explode(_rule_tokens(F.col("rule"))).alias("word")).distinct()
    used = pages.select(F.explode(_tokens(F.col("host"), F.col("path"))).alias("word")).join(words.select("word").distinct(), "word", "left_semi")
    rarest = F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), F.length("word") == 0, "word"))
    index = words.join(used.groupBy("word").count(), "word", "left").groupBy("rule").agg(rarest.alias("word"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread")
    index = rules.join(index, "rule").select("rule", "verdict", "rank", "word", _pattern(F.col("rule")).alias("pattern"), copies)

    # The null among  no rule, so each row has it once whatever it fits.
    looked_up = F.explode(F.concat(_tokens(F.col("host"), F.col("path")), F.array(F.lit(None).cast("string"))))
    spread = F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(SPREAD)).cast("int")
    tried = pages.select("*", spread.alias("spread"), looked_up.alias("word")).join(index, ["word", "spread"], "left")
    fits = F.when(F.expr("concat(host, path) rlike pattern"), F.struct("rank", F.length("rule").alias("length"), "rule", "verdict"))
    best = tried.groupBy("page_id", "host", "path").agg(F.max(fits).alias("best"), F.count_if(F.col("word").isNull()).alias("copies"))
    best = best.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return best.select("page_id", "host", "path", "best.rule", "best.rank", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
