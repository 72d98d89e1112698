"""From raw documents to packed training sequences.

``run`` applies the stages one after another to the documents table of a folder.
Each stage's result is written under the checkpoint folder and read back, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.decontamination import benchmark_hits
from jobsight.llm.language import in_learned_languages, learn_languages
from jobsight.llm.near_duplicates import near_duplicates
from jobsight.llm.packing import pack_documents
from jobsight.llm.secrets import redact_secrets
from jobsight.session import fresh_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop noise and documents in none of the labelled languages; without labels, only those without any letter."""
    return in_learned_languages(docs, learn_languages(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest doc_id."""
    return docs.join(near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).where(F.size("items") > 0)
    return docs.join(hits.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put a mark in the place of every password, key and token."""
    return redact_secrets(docs).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Places for all documents in sequences of 2048 tokens, by the tokenizer in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", hide_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of ``<base_dir>/documents.parquet``."""
    docs, path = spark.read.parquet(f"{base_dir}/documents.parquet"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
