"""The position topic: Kafka when a broker is configured, landed record files otherwise.

Landed files hold topic records with Kafka's own record columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), so the same parsing serves both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail.functions import encode_json
from skytrail.sources.layers import LAYER_COMPRESSION
from skytrail.schema import TOPIC_RECORD_SCHEMA

POSITION_TOPIC = "positions.raw"


def kafka_reader_options(
    servers: str, topic: str, starting_offsets: str = "latest", **extra: str
) -> dict[str, str]:
    """Options of a Kafka read. ``starting_offsets`` only applies when the
    stream has no checkpoint yet; a checkpoint always wins."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def kafka_writer_options(servers: str, topic: str, **extra: str) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def topic_source(
    spark: SparkSession,
    servers: str,
    topic: str = POSITION_TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    **extra: str,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream (needs the Kafka connector)."""
    if max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts = kafka_reader_options(servers, topic, starting_offsets, **extra)
    return spark.readStream.format("kafka").options(**opts).load()


def topic_batch(spark: SparkSession, servers: str, topic: str = POSITION_TOPIC, **extra: str) -> DataFrame:
    """Every retained record of a Kafka topic, read once as a batch."""
    opts = kafka_reader_options(servers, topic, "earliest", endingOffsets="latest", **extra)
    return spark.read.format("kafka").options(**opts).load()


def observations_to_records(observations: DataFrame, topic: str | None = None) -> DataFrame:
    """One keyless record per observation: the JSON payload as UTF-8 bytes,
    all eight fields written under the producer's names, NULL as null."""
    cols = [F.lit(None).cast(T.BinaryType()).alias("key"), encode_json().alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return observations.select(*cols)


def topic_publish(observations: DataFrame, servers: str, topic: str = POSITION_TOPIC, **extra: str) -> None:
    """Send one keyless message per observation to a Kafka topic."""
    records = observations_to_records(observations)
    records.write.format("kafka").options(**kafka_writer_options(servers, topic, **extra)).save()


def topic_records(records: DataFrame, topic: str = POSITION_TOPIC) -> DataFrame:
    """``records`` with all columns of a topic record, those it lacks as NULL."""
    if "topic" not in records.columns:
        records = records.withColumn("topic", F.lit(topic))
    return records.select(
        *[
            (F.col(f.name) if f.name in records.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in TOPIC_RECORD_SCHEMA.fields
        ]
    )


def land_records(records: DataFrame, path: str, topic: str = POSITION_TOPIC) -> str:
    """Land topic records as Parquet in a new sub-folder of ``path`` (the
    file-based stand-in for a broker). Returns the sub-folder."""
    target = f"{path.rstrip('/')}/records-{uuid.uuid4().hex[:16]}"
    topic_records(records, topic).write.mode("errorifexists").option("compression", LAYER_COMPRESSION).parquet(target)
    return target


def landed_topic_scan(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """All landed topic records under ``path`` as a batch."""
    reader = spark.read.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def landed_topic_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    starting_timestamp_ms: int | None = None,
) -> DataFrame:
    """Newly landed topic record files below the folder ``path`` (sub-folders
    included, as ``land_records`` writes them) as a stream.

    ``starting_timestamp_ms`` (epoch milliseconds) skips records created
    before it, the file counterpart of a Kafka start position; by default
    every landed record is read. A checkpoint, once written, decides which
    files are new.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(path)
    if starting_timestamp_ms is not None:
        records = records.where(F.col("timestamp") >= F.timestamp_millis(F.lit(int(starting_timestamp_ms))))
    return records
