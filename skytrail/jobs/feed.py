"""Jobs that keep standing layers up to date and watch the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail import operators as ops
from skytrail.jobs.sql import (
    AIRBORNE_PREDICATE,
    MESSAGE_OBSERVATIONS_SQL,
    SILVER_FROM_BRONZE,
    SPOILT_RECORDS_SQL,
    USABLE_ROWS_PREDICATE,
)
from skytrail.jobs.tables import MESSAGES_TABLE, SNAPSHOTS_TABLE, bronze, table_path
from skytrail.operators import feed, messages_to_observations
from skytrail.plans import chains, increment, ingest
from skytrail.sources.layers import LAYER_COMPRESSION, layer_append
from skytrail.sources.snapshots import snapshot_stream
from skytrail.sources.topic import landed_topic_scan, landed_topic_stream
from skytrail.streaming import micro_batch_run, stream_append
from skytrail.workspace import fresh_folder, layer_folder, write_committed


def topic_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records missing between the first and last landed offset of each topic partition."""
    return feed.topic_loss_audit(landed_topic_scan(spark, table_path(source_dir, MESSAGES_TABLE)))


TOPIC_LOSSES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS repeated_rows,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_records
FROM position_messages GROUP BY topic, "partition"
"""


def bronze_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each aircraft's newest observation lies behind the topic's newest record."""
    records = landed_topic_scan(spark, table_path(source_dir, MESSAGES_TABLE))
    return feed.bronze_freshness(bronze(spark, source_dir), records)


AIRCRAFT_LAG_SQL = """
SELECT aircraft_id, max(observed_at) AS last_observed_at, newest_record_at,
       newest_record_at - max(observed_at) AS lag_s
FROM bronze_positions,
     (SELECT CAST(floor(epoch(max("timestamp"))) AS BIGINT) AS newest_record_at FROM position_messages) newest
GROUP BY aircraft_id, newest_record_at
"""


def flight_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Begin, end and highest point of every flight in the clean history."""
    return feed.flight_log(ops.clean_observations(bronze(spark, source_dir)), gap_s=1800)


FLIGHTS_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()},
gaps AS (
  SELECT *, observed_at - lag(observed_at) OVER w AS gap FROM silver WHERE observed_at IS NOT NULL
  WINDOW w AS (PARTITION BY aircraft_id, callsign, country ORDER BY observed_at)
), runs AS (
  SELECT *, count(*) FILTER (WHERE gap > 1800) OVER (
    PARTITION BY aircraft_id, callsign, country ORDER BY observed_at) AS run FROM gaps
)
SELECT aircraft_id, callsign, country, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       arg_min(latitude, observed_at) AS start_latitude, arg_min(longitude, observed_at) AS start_longitude,
       arg_max(latitude, observed_at) AS end_latitude, arg_max(longitude, observed_at) AS end_longitude,
       max(altitude_m) AS max_altitude_m, count(*) AS sightings
FROM runs GROUP BY aircraft_id, callsign, country, run
"""


def flight_outline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flight's path in few points, at most a kilometre off."""
    return feed.flight_outline(ops.clean_observations(bronze(spark, source_dir)), error_m=1000.0, gap_s=1800)


def publish_snapshot_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish newly landed snapshots as topic records until caught up; returns
    the content of all records published so far."""
    folder = layer_folder(spark, "publish_snapshot_stream")
    snapshots = snapshot_stream(spark, table_path(source_dir, SNAPSHOTS_TABLE))
    micro_batch_run(
        ingest.publish_snapshot_stream(
            snapshots, f"{folder}/checkpoint", landing_path=f"{folder}/topic", trigger="available_now"
        )
    )
    return messages_to_observations(landed_topic_scan(spark, f"{folder}/topic"))


def catch_up_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the topic's new records to the Bronze that earlier runs left, then
    rebuild Silver and Gold over the whole history; returns Gold.

    The first run takes the landed Bronze over into the lasting layer folder.
    """
    folder = layer_folder(spark, "catch_up_layers")
    earlier = f"{folder}/bronze/earlier"
    if not write_committed(spark, earlier):
        bronze(spark, source_dir).write.mode("overwrite").option("compression", LAYER_COMPRESSION).parquet(earlier)
    records = landed_topic_stream(spark, table_path(source_dir, MESSAGES_TABLE))
    _, gold = chains.messages_to_gold(
        spark, records, f"{folder}/bronze", f"{folder}/checkpoint", f"{folder}/silver", f"{folder}/gold"
    )
    return gold


def gold_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the standing Gold that the topic's new records add, change or remove."""
    records = landed_topic_stream(spark, table_path(source_dir, MESSAGES_TABLE))
    return increment.gold_increment(bronze(spark, source_dir), records, layer_folder(spark, "gold_increment"))


def live_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow the topic until caught up, counting the different aircraft of each
    country in the air in each hour; returns the counts so far."""
    folder = layer_folder(spark, "live_traffic")
    records = landed_topic_stream(spark, table_path(source_dir, MESSAGES_TABLE))
    micro_batch_run(
        stream_append(
            feed.live_traffic(records), f"{folder}/updates", f"{folder}/checkpoint", "available_now", output_mode="update"
        )
    )
    updates = spark.read.schema("hour_start long, country string, aircraft long").option("recursiveFileLookup", "true")
    return feed.newest_traffic(updates.parquet(f"{folder}/updates"))


HOURLY_AIRCRAFT_SQL = f"""
SELECT observed_at - ((observed_at % 3600) + 3600) % 3600 AS hour_start, country, count(DISTINCT aircraft_id) AS aircraft
FROM ({MESSAGE_OBSERVATIONS_SQL}) observations
WHERE {USABLE_ROWS_PREDICATE} AND {AIRBORNE_PREDICATE} AND aircraft_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY 1, 2
"""


def lost_contact_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow the topic until caught up, noting when each aircraft was heard;
    returns the alerts for those that fell silent in the air."""
    folder = layer_folder(spark, "lost_contact_alerts")
    summaries = feed.contact_summaries(landed_topic_stream(spark, table_path(source_dir, MESSAGES_TABLE)))
    micro_batch_run(
        stream_append(summaries, f"{folder}/updates", f"{folder}/checkpoint", "available_now", output_mode="update")
    )
    updates = spark.read.schema(summaries.schema).option("recursiveFileLookup", "true").parquet(f"{folder}/updates")
    return feed.lost_contact_alerts(updates)


SILENT_AIRCRAFT_SQL = f"""
WITH seconds AS (
  SELECT aircraft_id, observed_at,
         max(struct_pack(altitude_m, speed_ms, latitude, longitude)) FILTER (WHERE {USABLE_ROWS_PREDICATE} AND {AIRBORNE_PREDICATE}) AS best
  FROM ({MESSAGE_OBSERVATIONS_SQL}) observations
  WHERE aircraft_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1, 2
), silences AS (
  SELECT *, lead(observed_at) OVER (PARTITION BY aircraft_id ORDER BY observed_at) AS back_at FROM seconds
)
SELECT aircraft_id, observed_at AS last_seen_at, back_at, best.latitude, best.longitude, best.altitude_m
FROM silences, (SELECT CAST(floor(epoch(max("timestamp"))) AS BIGINT) AS newest_at FROM position_messages) newest
WHERE best IS NOT NULL AND coalesce(back_at, newest_at) - observed_at > 1800
"""


def quarantine_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the topic records that Bronze can't hold in full to a quarantine
    table of their own, bytes unchanged; returns that table."""
    records = landed_topic_scan(spark, table_path(source_dir, MESSAGES_TABLE))
    return spark.read.parquet(
        layer_append(feed.spoilt_messages(records), fresh_folder(spark, "quarantine_messages"), "quarantine")
    )


QUARANTINED_RECORDS_SQL = SPOILT_RECORDS_SQL


def replay_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations recovered from messages with mere formatting faults, appended to Bronze once each."""
    folder = layer_folder(spark, "replay_quarantine")
    records = landed_topic_stream(spark, table_path(source_dir, MESSAGES_TABLE))
    return ingest.replay_quarantine(records, f"{folder}/quarantine", f"{folder}/bronze", f"{folder}/checkpoint")
