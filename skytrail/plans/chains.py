"""Whole runs, from landed input to Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail.operators import snapshots_to_observations
from skytrail.plans.ingest import ingest_bronze
from skytrail.plans.layers import SilverBuild, refresh_layers
from skytrail.sources.layers import layer_append
from skytrail.streaming import micro_batch_run


def snapshots_to_gold(
    spark: SparkSession, snapshots: DataFrame, bronze_path: str, silver_path: str, gold_path: str
) -> tuple[SilverBuild, DataFrame]:
    """Decode snapshots into Bronze (appended), then rebuild Silver and Gold.

    A snapshot landed twice gives the same rows twice in Bronze; they share
    aircraft and second, so Silver keeps one and Gold counts it once.
    """
    layer_append(snapshots_to_observations(snapshots), bronze_path, "snapshots")
    return refresh_layers(spark, bronze_path, silver_path, gold_path)


def messages_to_gold(
    spark: SparkSession,
    records: DataFrame,
    bronze_path: str,
    checkpoint: str,
    silver_path: str,
    gold_path: str,
    timeout_s: float | None = None,
) -> tuple[SilverBuild, DataFrame]:
    """Stream topic records into Bronze until caught up, then rebuild Silver and Gold.

    The stream runs with the ``available_now`` trigger and the checkpoint, so a
    rerun appends only records that arrived since; the rebuilds then read the
    whole of Bronze.
    """
    query = ingest_bronze(records, bronze_path, checkpoint, trigger="available_now")
    micro_batch_run(query, timeout_s)
    return refresh_layers(spark, bronze_path, silver_path, gold_path)
