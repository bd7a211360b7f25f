"""Corpus jobs as functions of ``(spark, source_dir)``, each over a whole landed table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.llm import (
    decontamination,
    divergence,
    factorisation_machine,
    hidden_markov,
    m_tree,
    mixing,
    packing,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    warc,
)
from skytrail.workspace import fresh_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """Remainder of the checksum of a document's id, to hold documents out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of the document sources takes from each document, as large as the corpus."""
    return mixing.mix_plan(table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.quality_report(table(spark, source_dir, "documents"))


def quality_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels to learn from; a fifth of the documents is held out."""
    return table(spark, source_dir, "labels").where(_fold(5) != 0)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = table(spark, source_dir, "documents")
    model = factorisation_machine.train(docs, quality_training(spark, source_dir), "quality")
    scored = docs.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), factorisation_machine.score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of the documents, near equal in bytes."""
    shards = sharding.balanced_shards(table(spark, source_dir, "documents"), shards=8)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"), shingle=4, radius=4)


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, by the model in the folder ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_report(table(spark, source_dir, "documents"), model, limit=4096)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder and read them back, one row per page.

    Fails if an archive just written has a gap, since a page may be missing then.
    """
    path = f"{fresh_folder(spark, 'archives')}/warc"
    warc.write_archives(table(spark, source_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")
    gap = F.raise_error(F.concat_ws(" ", F.lit("Damaged archive:"), "file", "offset", "problem"))
    return warc.read_archives(spark, path).select(
        page(F.when(F.col("problem").isNull(), F.col("record_id")).otherwise(gap)).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten embeddings with the largest inner products for every hundredth embedding."""
    return m_tree.largest_products(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens, by the ranks in the folder ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(table(spark, source_dir, "documents"), ranks, capacity=2048)


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document, by a language model of six sevenths of them."""
    return hidden_markov.score_texts(table(spark, source_dir, "documents"), held_out=_fold(7) == 2)


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of each language diverge, and the terms that set each apart."""
    return divergence.source_divergence(table(spark, source_dir, "documents"), least_documents=3, top_terms=200)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, with a digest of the items' ids."""
    docs, items = table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark")
    found = decontamination.benchmark_passages(docs, items, window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
