"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with the same columns; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm import credentials, language, packing, passages, simhash
from panewise.llm.components import saved
from panewise.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language that the labelled ones teach."""
    return language.keep_known_languages(docs, language.train(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first_of_groups(docs, shingle_words=4, max_distance=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents that consist of them."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint"), "doc_id": F.col("doc_id")}
    # The other columns travel as one, so that none can clash with those of the result.
    others = F.struct(F.lit(0), *[c for c in docs.columns if c not in new]).alias("document")
    cut = passages.remove_repeated_passages(docs.select("doc_id", "text", others), carry=["document"])
    return cut.where(F.col("n_removed") < F.col("n_words")).select(
        *[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    clean = credentials.redact_secrets(docs, credentials.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return packing.pack_documents(docs, tokenizer, max_tokens=2048)


STAGES = [
    ("language", known_languages),
    ("near_copies", without_near_copies),
    ("passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each result written before the next stage reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
