"""Ingestion jobs: snapshots and topic records into Bronze, and whole chains to Gold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skytrail.jobs.sql import (
    AIRBORNE_PREDICATE,
    GOLD_FROM_SILVER,
    MESSAGE_OBSERVATIONS_SQL,
    NUMBER_TEXT_CASE,
    RECORD_LATENESS_SQL,
    UNICODE_BLANK_CLASS,
    USABLE_ROWS_PREDICATE,
)
from skytrail.jobs.tables import MESSAGES_TABLE, SNAPSHOTS_TABLE, table_path
from skytrail.operators import late_arrivals as late_arrival_counts
from skytrail.plans import chains, ingest
from skytrail.sources.layers import bronze_scan
from skytrail.sources.snapshots import snapshot_scan, snapshot_stream
from skytrail.sources.topic import POSITION_TOPIC, landed_topic_scan, landed_topic_stream
from skytrail.streaming import micro_batch_run
from skytrail.workspace import fresh_folder, layer_folder


# Kafka brokers and topic for published messages, from the session
# configuration; without brokers, messages are landed as record files.
TOPIC_SERVERS_KEY = "spark.skytrail.topic.servers"
TOPIC_NAME_KEY = "spark.skytrail.topic.name"


def snapshots_to_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode every landed snapshot into observation rows and publish one
    message per row: to Kafka when the session names brokers, otherwise as
    landed topic records in a fresh folder. Returns the rows."""
    ws = fresh_folder(spark, "snapshots_to_messages")
    snapshots = snapshot_scan(spark, table_path(source_dir, SNAPSHOTS_TABLE))
    observations = ingest.snapshots_to_messages(snapshots)
    landed = ingest.publish_observations(
        observations,
        servers=spark.conf.get(TOPIC_SERVERS_KEY, None),
        topic=spark.conf.get(TOPIC_NAME_KEY, POSITION_TOPIC),
        landing_path=f"{ws}/topic",
    )
    if landed:
        logging.getLogger("skytrail").info("messages landed in %s", landed)
    return observations


# State-vector slots are 1-based in this dialect.
DECODED_SNAPSHOTS_SQL = f"""
SELECT s[1] AS aircraft_id,
       CASE WHEN s[2] IS NULL OR s[2] = '' THEN 'Desconocido'
            ELSE regexp_replace(s[2], '^{UNICODE_BLANK_CLASS}+|{UNICODE_BLANK_CLASS}+$', '', 'g') END AS callsign,
       s[3] AS country,
       {NUMBER_TEXT_CASE.format(x="s[6]")} AS longitude,
       {NUMBER_TEXT_CASE.format(x="s[7]")} AS latitude,
       {NUMBER_TEXT_CASE.format(x="s[8]")} AS altitude_m,
       {NUMBER_TEXT_CASE.format(x="s[10]")} AS speed_ms,
       captured_at AS observed_at
FROM (SELECT captured_at, unnest(states) AS s FROM state_snapshots) vectors
"""


def snapshot_stream_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed snapshots into the job's Bronze layer with a checkpoint,
    until caught up; returns Bronze as written."""
    ws = layer_folder(spark, "snapshot_stream_to_bronze")
    stream = snapshot_stream(spark, table_path(source_dir, SNAPSHOTS_TABLE))
    query = ingest.snapshot_stream_to_bronze(
        stream, f"{ws}/bronze", f"{ws}/checkpoints/bronze", trigger="available_now"
    )
    micro_batch_run(query)
    return bronze_scan(spark, f"{ws}/bronze")


STREAMED_SNAPSHOTS_SQL = DECODED_SNAPSHOTS_SQL


def ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed topic records into the job's Bronze layer with a
    checkpoint, until caught up; returns Bronze as written."""
    ws = layer_folder(spark, "ingest_bronze")
    stream = landed_topic_stream(spark, table_path(source_dir, MESSAGES_TABLE))
    query = ingest.ingest_bronze(stream, f"{ws}/bronze", f"{ws}/checkpoints/bronze", trigger="available_now")
    micro_batch_run(query)
    return bronze_scan(spark, f"{ws}/bronze")


STREAMED_MESSAGES_SQL = MESSAGE_OBSERVATIONS_SQL


def backfill_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append all landed topic records to a fresh Bronze layer in one batch;
    returns Bronze as written."""
    ws = fresh_folder(spark, "backfill_bronze")
    records = landed_topic_scan(spark, table_path(source_dir, MESSAGES_TABLE))
    ingest.backfill_bronze(records, f"{ws}/bronze")
    return bronze_scan(spark, f"{ws}/bronze")


BACKFILLED_MESSAGES_SQL = MESSAGE_OBSERVATIONS_SQL


def snapshots_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed snapshots into Bronze, then Silver and Gold; returns Gold as written."""
    ws = fresh_folder(spark, "snapshots_to_gold")
    snapshots = snapshot_scan(spark, table_path(source_dir, SNAPSHOTS_TABLE))
    _, gold = chains.snapshots_to_gold(spark, snapshots, f"{ws}/bronze", f"{ws}/silver", f"{ws}/gold")
    return gold


SNAPSHOT_GOLD_SQL = f"""
WITH decoded AS ({DECODED_SNAPSHOTS_SQL}),
silver AS (
  SELECT aircraft_id, callsign, country, longitude, latitude, altitude_m, speed_ms, observed_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY aircraft_id, observed_at
      ORDER BY altitude_m DESC NULLS LAST, speed_ms DESC NULLS LAST, latitude DESC NULLS LAST,
               longitude DESC NULLS LAST, callsign DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM decoded
    WHERE {USABLE_ROWS_PREDICATE} AND {AIRBORNE_PREDICATE}
  ) ranked
  WHERE rn = 1
), {GOLD_FROM_SILVER.strip()}
SELECT * FROM gold
"""


def messages_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed topic records into Bronze until caught up, then
    rebuild Silver and Gold; returns Gold as written."""
    ws = layer_folder(spark, "messages_to_gold")
    stream = landed_topic_stream(spark, table_path(source_dir, MESSAGES_TABLE))
    _, gold = chains.messages_to_gold(
        spark, stream, f"{ws}/bronze", f"{ws}/checkpoints/bronze", f"{ws}/silver", f"{ws}/gold"
    )
    return gold


MESSAGE_GOLD_SQL = f"""
WITH decoded AS ({MESSAGE_OBSERVATIONS_SQL}),
silver AS (
  SELECT aircraft_id, callsign, country, longitude, latitude, altitude_m, speed_ms, observed_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY aircraft_id, observed_at
      ORDER BY altitude_m DESC NULLS LAST, speed_ms DESC NULLS LAST, latitude DESC NULLS LAST,
               longitude DESC NULLS LAST, callsign DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM decoded
    WHERE {USABLE_ROWS_PREDICATE} AND {AIRBORNE_PREDICATE}
  ) ranked
  WHERE rn = 1
), {GOLD_FROM_SILVER.strip()}
SELECT * FROM gold
"""


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour of record time: landed topic records, those with an
    observation time, those more than five minutes behind it, and the
    largest lag in seconds."""
    records = landed_topic_scan(spark, table_path(source_dir, MESSAGES_TABLE))
    return late_arrival_counts(records, limit_s=300, bucket_s=3600)


LATE_ARRIVALS_SQL = RECORD_LATENESS_SQL
