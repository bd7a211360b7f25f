"""Ingestion into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skytrail.operators import messages_to_observations, snapshots_to_observations
from skytrail.operators.feed import repaired_messages, spoilt_messages
from skytrail.schema import OBSERVATION_COLUMNS
from skytrail.sources.layers import layer_append
from skytrail.sources.topic import (
    POSITION_TOPIC,
    kafka_writer_options,
    land_records,
    observations_to_records,
    topic_publish,
    topic_records,
)
from skytrail.streaming import micro_batch_run, stream_append
from skytrail.streaming.sink import trigger_options


def snapshots_to_messages(snapshots: DataFrame) -> DataFrame:
    """Observation rows, one per state vector of each snapshot, ready to be
    published: callsign normalised, the snapshot's time as observation time.
    Batch or stream."""
    return snapshots_to_observations(snapshots)


def publish_observations(
    observations: DataFrame,
    servers: str | None = None,
    topic: str = POSITION_TOPIC,
    landing_path: str | None = None,
) -> str | None:
    """Publish one keyless UTF-8 JSON message per observation.

    To Kafka when ``servers`` is given; otherwise land the records as Parquet
    under ``landing_path`` and return the folder written.
    """
    if servers:
        topic_publish(observations, servers, topic)
        return None
    if not landing_path:
        raise ValueError("Give Kafka servers or a landing path for the messages")
    return land_records(observations_to_records(observations, topic), landing_path, topic)


def ingest_bronze(
    records: DataFrame,
    bronze_path: str,
    checkpoint: str,
    trigger: str | None = None,
    query_name: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream topic records into Bronze as typed observations.

    ``records`` is a streaming DataFrame with a binary ``value`` column: a
    Kafka subscription or a stream of landed record files. Malformed payloads
    become rows of NULLs. Start position (when there is no checkpoint yet) is
    the source's option; the checkpoint takes over afterwards.
    """
    return stream_append(
        messages_to_observations(records), bronze_path, checkpoint, trigger, query_name, files_per_batch
    )


def snapshot_stream_to_bronze(
    snapshots: DataFrame,
    bronze_path: str,
    checkpoint: str,
    trigger: str | None = None,
    query_name: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream landed snapshots straight into Bronze, one row per state vector."""
    return stream_append(
        snapshots_to_observations(snapshots), bronze_path, checkpoint, trigger, query_name, files_per_batch
    )


def backfill_bronze(records: DataFrame, bronze_path: str) -> str:
    """Append every given topic record to Bronze in one batch, as a new
    sub-folder that no other writer touches. Returns that sub-folder."""
    return layer_append(messages_to_observations(records), bronze_path, "backfill")


def replay_quarantine(records: DataFrame, quarantine_path: str, bronze_path: str, checkpoint: str) -> DataFrame:
    """Set aside the spoilt ones of a stream of records, and append to Bronze what can be read from them after all.

    Both steps go on from their checkpoints, so no record is appended again on a
    later run. The quarantine keeps all original bytes; a record there without a
    ``reading`` is beyond repair. Returns the readings recovered so far.
    """
    spark = records.sparkSession
    judged = repaired_messages(spoilt_messages(records))
    micro_batch_run(stream_append(judged, quarantine_path, f"{checkpoint}/quarantine", "available_now"))

    def recovered(reader) -> DataFrame:
        stored = reader.schema(judged.schema).option("recursiveFileLookup", "true").parquet(quarantine_path)
        return stored.where("reading is not null").select("topic", "partition", "offset", "reading.*")

    readings = recovered(spark.readStream).select(*OBSERVATION_COLUMNS)
    micro_batch_run(stream_append(readings, bronze_path, f"{checkpoint}/bronze", "available_now"))
    return recovered(spark.read)


def publish_snapshot_stream(
    snapshots: DataFrame,
    checkpoint: str,
    servers: str | None = None,
    topic: str = POSITION_TOPIC,
    landing_path: str | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Publish newly landed snapshots continuously, one keyless message per state vector.

    To Kafka when ``servers`` is given, otherwise as record files under
    ``landing_path``. After a stop the checkpoint lets the query go on with the
    snapshots not yet published; Kafka may then hold the last batch twice.
    """
    records = observations_to_records(snapshots_to_observations(snapshots), topic)
    if not servers:
        if not landing_path:
            raise ValueError("Give Kafka servers or a landing path for the messages")
        return stream_append(topic_records(records, topic), landing_path, checkpoint, trigger)
    writer = records.writeStream.format("kafka").options(**kafka_writer_options(servers, topic))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger_options(trigger) or {"processingTime": "0 seconds"})).start()
