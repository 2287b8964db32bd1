"""The corpus operators applied to the tables of one folder.

Every function takes ``(spark, tables_dir)``, reads the whole tables and returns
one row per document, vector or piece.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm import (byte_pairs, credentials, language, licenses, line_rules, packing, passages, pieces, quality,
                          simhash, vectors, whitening)
from panewise.sources.tables import table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _tokenizer_file(name: str) -> Path:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """A document's fold, by which some labels are kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learnt from two thirds of the labels."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality.train(labels.where(_fold(3) != 1), docs)
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from three quarters of the documents."""
    docs = _documents(spark, tables_dir)
    model = language.train(docs.where(_fold(4) != 2))
    return language.identify_language(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of earlier documents are removed."""
    out = passages.remove_repeated_passages(_documents(spark, tables_dir))
    words = F.array_join(line_rules.words_of(F.col("kept_text")), " ")
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    out = simhash.simhash_groups(_documents(spark, tables_dir), shingle_words=4, max_distance=4)
    return out.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    model = _tokenizer_file("piece_bpe_32k.model").read_bytes()
    out = pieces.encode_and_decode(_documents(spark, tables_dir), model)
    return out.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    tokenizer = _tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    out = packing.pack_documents(_documents(spark, tables_dir), tokenizer, max_tokens=2048)
    return out.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                      "sequence_id", "offset")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link count and near-duplicate group of each embedding at a cosine of 0.95."""
    return vectors.near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), threshold=0.95)


def line_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and the verdict of the rules on common lines."""
    return line_rules.apply_line_rules(_documents(spark, tables_dir))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the pattern matches, and all spans."""
    docs = _documents(spark, tables_dir)
    found = credentials.find_secrets(docs, credentials.train(docs))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("findings", lambda x: x["kind"] != "model")), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document, with how much of each template is covered and where."""
    return licenses.scan_licenses(_documents(spark, tables_dir)).select(
        "doc_id", F.size("licenses").cast("bigint").alias("n_licenses"), "licenses")


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken").read_text(encoding="ascii")
    out = byte_pairs.encode_and_decode(_documents(spark, tables_dir), ranks, packing.SPLIT)
    return out.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of each embedding, whose entries are taken in steps of 1/256."""
    entry = lambda c: c.cast("double")
    rows = spark.read.parquet(table_path(tables_dir, "embeddings")).where(
        F.forall("embedding", lambda c: c.isNotNull() & (F.abs(entry(c)) < float("inf"))))
    steps = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(entry(c) * 256)).alias("vector"))
    return whitening.whiten_vectors(steps, components=4).select(
        "vec_id", "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", "explained",
        "identity_error")
