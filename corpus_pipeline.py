"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before
kept. ``run`` writes every stage's result to the shared folder and reads it back,
so that a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.llm import factorisation_machine, jobs, mixing, packing, quality_rules, simhash
from skytrail.workspace import fresh_folder


def reject_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def reject_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for low quality.

    It learns from the labelled rows of the raw documents: the rules before this
    stage leave hardly any example of low quality.
    """
    raw = jobs.table(spark, sf_dir, "documents")
    model = factorisation_machine.train(raw, jobs.quality_training(spark, sf_dir), "quality")
    return factorisation_machine.keep_likely(docs, model, threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, shingle=4, radius=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or drop documents so that the sources have their target shares."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 2048.

    Mixing repeats documents: ``copy`` is a number of its own for each row, so that
    the pieces of a text can be put together again.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    numbered = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("copy")).alias("document"), "text")
    packed = packing.pack_documents(numbered, ranks, key="document", with_ids=True, group_rows=1024)
    return packed.select("document.*", "*").drop("document")


STAGES = [
    ("quality_rules", reject_by_rules),
    ("quality_classifier", reject_by_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    folder, docs = fresh_folder(spark, "corpus"), jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
