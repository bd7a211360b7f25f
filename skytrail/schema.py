"""Schemas of the feed, its layers and the serving table.

Every field is nullable: the feed is dirty and the layers keep NULLs as they
come. Time is a long of epoch seconds throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Observation columns in Bronze and Silver, in layer order.
OBSERVATION_COLUMNS = (
    "aircraft_id",
    "callsign",
    "country",
    "longitude",
    "latitude",
    "altitude_m",
    "speed_ms",
    "observed_at",
)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("aircraft_id", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("altitude_m", T.DoubleType()),
        T.StructField("speed_ms", T.DoubleType()),
        T.StructField("observed_at", T.LongType()),
    ]
)

# Field names of a position message as the producer writes them, paired with
# the observation column each one fills.
MESSAGE_FIELDS = (
    ("id_vuelo", "aircraft_id"),
    ("callsign", "callsign"),
    ("pais", "country"),
    ("longitud", "longitude"),
    ("latitud", "latitude"),
    ("altitud", "altitude_m"),
    ("velocidad", "speed_ms"),
    ("timestamp", "observed_at"),
)

# The message payload as JSON, typed against the observation schema.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(wire, OBSERVATION_SCHEMA[column].dataType)
        for wire, column in MESSAGE_FIELDS
    ]
)

# A record of the position topic, as the Kafka source yields it and as
# landed topic files store it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One response of the state API as landed: each inner list is one aircraft,
# read by position, every slot the text of its JSON value.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("captured_at", T.LongType()),
        T.StructField("states", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

# Slots of a state vector that feed an observation (0-based).
STATE_SLOTS = {
    "aircraft_id": 0,
    "callsign": 1,
    "country": 2,
    "longitude": 5,
    "latitude": 6,
    "altitude_m": 7,
    "speed_ms": 9,
}

SUMMARY_COLUMNS = (
    "aircraft_id",
    "callsign",
    "country",
    "max_altitude_m",
    "avg_speed_ms",
    "sightings",
    "last_seen_at",
    "last_latitude",
    "last_longitude",
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("aircraft_id", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("max_altitude_m", T.DoubleType()),
        T.StructField("avg_speed_ms", T.DoubleType()),
        T.StructField("sightings", T.LongType()),
        T.StructField("last_seen_at", T.LongType()),
        T.StructField("last_latitude", T.DoubleType()),
        T.StructField("last_longitude", T.DoubleType()),
    ]
)

# Keys of the layers.
SILVER_KEY = ("aircraft_id", "observed_at")
GOLD_KEY = ("aircraft_id", "callsign", "country")

# The four measures that must be present for a reading to be usable.
MEASURE_COLUMNS = ("latitude", "longitude", "altitude_m", "speed_ms")

# Callsign given to aircraft whose transponder sent none.
UNKNOWN_CALLSIGN = "Desconocido"
