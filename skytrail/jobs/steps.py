"""Single steps of the feed, each applied to the whole landed tables.

The chained jobs elsewhere in ``skytrail.jobs`` run these steps together;
here each one is exposed on its own, so that its output over real data can
be inspected and checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail import functions as fn
from skytrail import operators as ops
from skytrail.jobs.sql import (
    GOLD_FROM_SILVER,
    MESSAGE_FIELDS_SQL,
    MESSAGE_OBSERVATIONS_SQL,
    NUMBER_TEXT_CASE,
    SILVER_FROM_BRONZE,
    TWO_PLACE_MEAN_SPEED,
    UNICODE_BLANK_CLASS,
)
from skytrail.jobs.tables import BRONZE_TABLE, MESSAGES_TABLE, SNAPSHOTS_TABLE, bronze, table_path
from skytrail.plans import reports
from skytrail.schema import GOLD_KEY, MESSAGE_SCHEMA, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from skytrail.sources import layers as layer_io
from skytrail.sources import snapshots as snapshot_io
from skytrail.sources import topic as topic_io


def _snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot_io.snapshot_scan(spark, table_path(source_dir, SNAPSHOTS_TABLE))


def _vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.explode_states(_snapshots(spark, source_dir))


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return topic_io.landed_topic_scan(spark, table_path(source_dir, MESSAGES_TABLE))


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.clean_observations(bronze(spark, source_dir))


_VECTORS = "(SELECT captured_at, unnest(states) AS s FROM state_snapshots) vectors"
_WITH_SILVER = f"WITH {SILVER_FROM_BRONZE.strip()} "
_WITH_GOLD = f"WITH {SILVER_FROM_BRONZE.strip()}, {GOLD_FROM_SILVER.strip()} "


def snapshot_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed snapshot, read against the fixed snapshot schema."""
    return _snapshots(spark, source_dir)


def explode_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per state vector: the snapshot's capture time and the vector."""
    return _vectors(spark, source_dir)


def project_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state vector's slots as typed columns, the callsign as sent."""
    return ops.project_state(_vectors(spark, source_dir))


PROJECTED_STATES_SQL = f"""
SELECT captured_at, s[1] AS aircraft_id, s[2] AS callsign, s[3] AS country,
       {NUMBER_TEXT_CASE.format(x="s[6]")} AS longitude, {NUMBER_TEXT_CASE.format(x="s[7]")} AS latitude,
       {NUMBER_TEXT_CASE.format(x="s[8]")} AS altitude_m, {NUMBER_TEXT_CASE.format(x="s[10]")} AS speed_ms
FROM {_VECTORS}
"""


def normalize_callsign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state vector's callsign as sent and as published."""
    raw = F.get(F.col("state"), 1)
    return _vectors(spark, source_dir).select(
        raw.alias("sent_callsign"), fn.normalize_callsign(raw).alias("callsign")
    )


NORMALIZED_CALLSIGNS_SQL = f"""
SELECT s[2] AS sent_callsign,
       CASE WHEN s[2] IS NULL OR s[2] = '' THEN 'Desconocido'
            ELSE regexp_replace(s[2], '^{UNICODE_BLANK_CLASS}+|{UNICODE_BLANK_CLASS}+$', '', 'g') END AS callsign
FROM {_VECTORS}
"""


def stamp_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state vector's aircraft and the observation time it is given."""
    return _vectors(spark, source_dir).select(
        F.get(F.col("state"), 0).alias("aircraft_id"), fn.stamp_time("captured_at").alias("observed_at")
    )


STAMPED_TIMES_SQL = f"SELECT s[1] AS aircraft_id, captured_at AS observed_at FROM {_VECTORS}"


def decode_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every topic record's payload as text."""
    return _records(spark, source_dir).select(fn.decode_payload("value").alias("payload"))


DECODED_PAYLOADS_SQL = "SELECT decode(value) AS payload FROM position_messages"


def parse_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every topic record's payload parsed against the message schema, as one
    struct column under the producer's field names."""
    return _records(spark, source_dir).select(
        fn.parse_json(fn.decode_payload("value"), MESSAGE_SCHEMA).alias("message")
    )


def flatten_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed payloads with their fields promoted to columns."""
    return ops.flatten_struct(parse_json(spark, source_dir), "message")


PAYLOAD_FIELDS_SQL = MESSAGE_FIELDS_SQL


def select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed payload fields renamed to observation columns."""
    return ops.messages_to_observations(_records(spark, source_dir))


RENAMED_FIELDS_SQL = MESSAGE_OBSERVATIONS_SQL


def encode_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Bronze row as the keyless JSON message the producer would send."""
    return bronze(spark, source_dir).select(fn.encode_json().alias("value"))


def layer_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole Bronze layer, typed."""
    path = table_path(source_dir, BRONZE_TABLE)
    return layer_io.layer_scan(spark, path, OBSERVATION_SCHEMA, recursive=True)


BRONZE_ROWS_SQL = "SELECT * FROM bronze_positions"


def guarded_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole Bronze layer, read only after its files are checked."""
    path = table_path(source_dir, BRONZE_TABLE)
    return layer_io.guarded_scan(spark, path, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, recursive=True)


def dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver's rows, computed without writing the layer."""
    return _silver(spark, source_dir)


SILVER_SURVIVORS_SQL = _WITH_SILVER + "SELECT * FROM silver"


def aircraft_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold's rows, computed without writing either layer."""
    return ops.aircraft_summary(_silver(spark, source_dir))


AIRCRAFT_SUMMARY_SQL = _WITH_GOLD + "SELECT * FROM gold"


def _summary_column(spark: SparkSession, source_dir: str, *aggregates) -> DataFrame:
    return _silver(spark, source_dir).groupBy(*GOLD_KEY).agg(*aggregates)


def max_altitude(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest clean altitude per aircraft, callsign and country."""
    return _summary_column(spark, source_dir, fn.max_altitude().alias("max_altitude_m"))


MAX_ALTITUDE_SQL = _WITH_GOLD + "SELECT aircraft_id, callsign, country, max_altitude_m FROM gold"


def mean_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean clean speed per aircraft, callsign and country, rounded."""
    return _summary_column(spark, source_dir, fn.mean_speed().alias("avg_speed_ms"))


MEAN_SPEED_SQL = _WITH_GOLD + "SELECT aircraft_id, callsign, country, avg_speed_ms FROM gold"


def sightings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean observations per aircraft, callsign and country."""
    return _summary_column(spark, source_dir, fn.sightings().alias("sightings"))


SIGHTINGS_SQL = _WITH_GOLD + "SELECT aircraft_id, callsign, country, sightings FROM gold"


def last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest clean observation time per aircraft, callsign and country."""
    return _summary_column(spark, source_dir, fn.last_seen().alias("last_seen_at"))


LAST_SEEN_SQL = _WITH_GOLD + "SELECT aircraft_id, callsign, country, last_seen_at FROM gold"


def last_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position at the newest clean observation per aircraft, callsign and country."""
    latitude, longitude = fn.last_position()
    return _summary_column(spark, source_dir, latitude.alias("last_latitude"), longitude.alias("last_longitude"))


LAST_POSITION_SQL = _WITH_GOLD + "SELECT aircraft_id, callsign, country, last_latitude, last_longitude FROM gold"


def filter_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean observations of the countries holding more than five of them."""
    counted = F.count(F.lit(1)).alias("observations")
    return ops.filter_groups(_silver(spark, source_dir), ["country"], [counted], 5)


BUSY_COUNTRIES_SQL = _WITH_SILVER + "SELECT country, count(*) AS observations FROM silver GROUP BY country HAVING count(*) > 5"


def latest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 newest raw observations."""
    return ops.latest_bronze(bronze(spark, source_dir), 20)


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 3 as displayed: at most its first 20 countries."""
    return ops.preview(reports.fastest_countries(_silver(spark, source_dir)), 20)


FASTEST_COUNTRIES_SHOWN_SQL = (
    _WITH_SILVER + f"SELECT country, {TWO_PLACE_MEAN_SPEED} AS avg_speed_ms FROM silver "
    "GROUP BY country HAVING count(*) > 5 ORDER BY avg_speed_ms DESC, country ASC NULLS LAST LIMIT 20"
)


def round_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Bronze speed next to its value rounded half away from zero to two places."""
    return bronze(spark, source_dir).select("speed_ms", fn.round_measure("speed_ms").alias("speed_rounded"))


ROUNDED_SPEEDS_SQL = """
SELECT speed_ms,
       CASE WHEN isfinite(speed_ms) THEN CAST(round(CAST(speed_ms AS DECIMAL(38, 10)), 2) AS DOUBLE)
            ELSE speed_ms END AS speed_rounded
FROM bronze_positions
"""
