"""The operators of this package, each over a whole table of a folder.

Every function takes (spark, base_dir) and reads ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.decontamination import benchmark_hits
from jobsight.llm.language import learn_languages, predict_language
from jobsight.llm.licenses import find_licenses, learn_licenses
from jobsight.llm.near_duplicates import near_duplicates
from jobsight.llm.packing import pack_documents
from jobsight.llm.phrases import collocations
from jobsight.llm.secrets import KINDS, find_secrets
from jobsight.llm.sharding import shuffle_into_shards
from jobsight.llm.similar_vectors import similar_vectors
from jobsight.llm.url_rules import judge_urls
from jobsight.llm.web_archive import read_archive, write_archive
from jobsight.session import fresh_path

#: Hosts and paths with their verdicts; the longest that fits a URL decides.
SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
#: Parts of host names by which unwanted sites are known, blocked where no site rule decides.
#: With ``*`` they count within longer words too; others, such as "bets" in "alphabets", only between dots and hyphens.
UNWANTED_SITES = {
    "gambling": ["*casino*", "*gambling*", "*poker*", "*roulette*", "*jackpot*", "*betting*", "*sportsbook*", "bets", "slots", "bingo"],
    "drugs": ["*viagra*", "*xanax*", "*tramadol*", "*steroids*", "cialis", "pills", "meds"],
    "adult": ["*porn*", "*hentai*", "*camgirl*", "*erotic*", "adult", "sex", "xxx", "nude", "nudes", "escorts"],
    "spam": ["*linkfarm*", "*backlinks*", "*clickbait*", "spam"],
    "advertising": ["*adserver*", "*adservice*", "*adsystem*", "*doubleclick*", "*popunder*", "ads", "adverts", "banners"],
}


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near-duplicates: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))


def document_benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of a benchmark item, and of how many items."""
    hits = benchmark_hits(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = learn_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), trees).drop("text")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, uniformly shuffled into 16 shards whose row counts differ by one at most.

    Sizes and checksums are those of the texts as they lie in the shards.
    """
    dealt = shuffle_into_shards(spark.read.parquet(f"{base_dir}/documents.parquet"), 16)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def unwanted_site_rules() -> list[str]:
    """UNWANTED_SITES as rules for hosts."""
    names = [name for own in UNWANTED_SITES.values() for name in own]
    return [rule for n in names for rule in ([n] if "*" in n else [f"{n}.*", f"{n}-*", f"*-{n}.*", f"*-{n}-*"])]


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the site rules or else by the names of unwanted sites."""
    rules = [(rule, verdict, 1) for rule, verdict in SITE_RULES] + [(rule, "block", 0) for rule in unwanted_site_rules()]
    listed = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"), F.lit(k).alias("rank")) for r, v, k in rules)))
    judged = judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), spark.range(1).select(listed.alias("r")).select("r.*"))
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 1, F.col("rule")).alias("rule"), "verdict")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's record in a web archive that is written to the checkpoint folder and read back."""
    path = fresh_path(spark, "page-archive")
    write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, by the tokenizer in the folder TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence families that each document names, and the paragraphs where it does."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs, learn_licenses(docs))
    families = F.array_sort(F.array_distinct("licenses.family"))
    return found.select("doc_id", F.array_join(families, ",").alias("families"), F.size(F.array_distinct("licenses.paragraph")).cast("long").alias("n_paragraphs"), "licenses")


def vector_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's links at a cosine of 0.9 or more, and its group."""
    return similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 firmest phrases of two or three words in each language's documents."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
