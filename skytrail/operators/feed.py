"""Watching the feed: lost and spoilt records, silent aircraft, live traffic, and flights in the clean history."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail.functions import decode_payload, parse_json
from skytrail.functions.geo import outline
from skytrail.functions.numbers import DECIMAL_TEXT
from skytrail.operators.cleaning import drop_incomplete, filter_airborne, is_airborne, is_complete
from skytrail.operators.shaping import message_fields, messages_to_observations
from skytrail.schema import GOLD_KEY, MESSAGE_FIELDS, MESSAGE_SCHEMA

# Message fields that hold a number, in the order of the message.
_NUMBER_FIELDS = [wire for wire, _ in MESSAGE_FIELDS if MESSAGE_SCHEMA[wire].dataType != T.StringType()]
_BROKEN = "_broken"


def topic_loss_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: landed offsets, repeated rows, and offsets missing between the first and last.

    Repeats of an offset fold before the shuffle, and offsets are spread over
    all tasks, so a partition that holds most of the topic is no bottleneck.
    """
    landed = records.groupBy("topic", "partition", "offset").agg(F.count("*").alias("n"))
    audit = landed.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count("*").alias("records"),
        (F.sum("n") - F.count("*")).alias("repeated_rows"),
    )
    span = F.col("last_offset") - F.col("first_offset") + 1
    return audit.withColumn("missing_records", span - F.col("records"))


def bronze_freshness(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Per aircraft: its newest observation, the topic's newest record time, and the lag between them.

    The observations give ``last_observed_at``, the records ``newest_record_at``.
    """
    newest = records.agg(F.unix_seconds(F.max("timestamp")).alias("newest_record_at"))
    last = observations.groupBy("aircraft_id").agg(F.max("observed_at").alias("last_observed_at"))
    both = last.crossJoin(F.broadcast(newest))  # one row
    return both.withColumn("lag_s", F.col("newest_record_at") - F.col("last_observed_at"))


def _flights(silver: DataFrame, within: dict[str, Column], across: dict[str, Column], gap_s: int, part_s: int) -> DataFrame:
    """One row per run of sightings of an aircraft under one callsign without more than ``gap_s`` between two.

    Runs are found within parts of ``part_s`` seconds first and then joined across
    them, so that an aircraft with a large share of all rows is split by time.
    ``within`` sums up a part's sightings; ``across`` sums up those parts.
    """
    key = list(GOLD_KEY)
    part = F.floor(F.col("observed_at") / part_s)

    def numbered(rows: DataFrame, group: list[str], start: str, end: str) -> DataFrame:
        """Add ``run``, which rises wherever a row starts more than the gap after the one before."""
        order = Window.partitionBy(*group).orderBy(start)
        new = F.coalesce(F.col(start) - F.lag(end).over(order) > gap_s, F.lit(True)).cast("long")
        return rows.withColumn("new", new).withColumn("run", F.sum("new").over(order))

    timed = silver.where("observed_at is not null").withColumn("part", part)
    runs = numbered(timed, [*key, "part"], "observed_at", "observed_at").groupBy(*key, "part", "run").agg(
        F.min("observed_at").alias("started_at"),
        F.max("observed_at").alias("ended_at"),
        F.count("*").alias("sightings"),
        *[value.alias(name) for name, value in within.items()],
    )
    flights = numbered(runs.drop("run"), key, "started_at", "ended_at").groupBy(*key, "run").agg(
        F.min("started_at").alias("first"),
        F.max("ended_at").alias("last"),
        F.sum("sightings").alias("sightings"),
        *[value.alias(name) for name, value in across.items()],
    )
    return flights.drop("run").withColumnsRenamed({"first": "started_at", "last": "ended_at"})


def flight_log(silver: DataFrame, gap_s: int = 1800, part_s: int = 21_600) -> DataFrame:
    """Flights: runs of sightings of an aircraft under one callsign without more than ``gap_s`` between two."""
    place = F.struct("latitude", "longitude")
    within = {
        "start": F.min_by(place, "observed_at"),
        "end": F.max_by(place, "observed_at"),
        "max_altitude_m": F.max("altitude_m"),
    }
    across = {
        "start": F.min_by("start", "started_at"),
        "end": F.max_by("end", "ended_at"),
        "max_altitude_m": F.max("max_altitude_m"),
    }
    return _flights(silver, within, across, gap_s, part_s).select(
        *GOLD_KEY,
        "started_at",
        "ended_at",
        F.col("start.latitude").alias("start_latitude"),
        F.col("start.longitude").alias("start_longitude"),
        F.col("end.latitude").alias("end_latitude"),
        F.col("end.longitude").alias("end_longitude"),
        "max_altitude_m",
        "sightings",
    )


def flight_outline(silver: DataFrame, error_m: float = 1000.0, gap_s: int = 1800, part_s: int = 21_600) -> DataFrame:
    """Each flight's path in few sightings, from which no other one lies more than ``error_m`` metres away.

    Between two points of the path an aircraft is taken to move evenly in latitude
    and longitude, the shorter way round. No inner point could be left out alone.
    Silver holds at most one sighting of an aircraft a second, so a flight of a
    day has no more than 86,400 of them, however large the feed is.
    """
    sighting = F.struct("observed_at", "latitude", "longitude")
    within = {"track": F.collect_list(sighting)}
    across = {"track": F.array_sort(F.flatten(F.collect_list("track")))}

    @F.pandas_udf("array<int>")
    def kept(times: pd.Series, latitudes: pd.Series, longitudes: pd.Series) -> pd.Series:
        return pd.Series([outline(*track, error_m) for track in zip(times, latitudes, longitudes)])

    points = kept("track.observed_at", "track.latitude", "track.longitude")
    return _flights(silver, within, across, gap_s, part_s).select(
        *GOLD_KEY, "started_at", "sightings", F.transform(points, lambda i: F.get("track", i)).alias("path")
    )


def live_traffic(records: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Different aircraft in the air per bucket of observation time and country.

    Made for a stream of topic records in update mode: each aircraft counts when
    it is first seen in its bucket, so repeated records change nothing and late
    ones count where they belong. There is no watermark, hence the state keeps one
    row per aircraft, bucket and country for as long as the query lives.
    Observations without an aircraft or a time are left out.
    """
    flying = filter_airborne(drop_incomplete(messages_to_observations(records)))
    start = F.col("observed_at") - F.pmod("observed_at", F.lit(bucket_s))
    seen = flying.where("aircraft_id is not null and observed_at is not null").select(
        start.alias("hour_start"), "country", "aircraft_id"
    )
    return seen.dropDuplicates().groupBy("hour_start", "country").agg(F.count("*").alias("aircraft"))


def newest_traffic(updates: DataFrame) -> DataFrame:
    """Present counts from all updates that ``live_traffic`` gave: counts only rise, so the largest is the newest."""
    return updates.groupBy("hour_start", "country").agg(F.max("aircraft").alias("aircraft"))


def contact_summaries(records: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Per aircraft and span of ``gap_s`` seconds: its first and last sighting, and the newest record time.

    Made for a stream of topic records in update mode. A silence longer than the gap
    never fits between two sightings of one span, so nothing else need be kept, and
    an aircraft that sends most of the records is split by time. Late records change
    the summaries of their own span. ``last.flying`` is the reading in the air at the
    last second that Silver would keep, NULL if there is none.
    """
    received = records.withColumnRenamed("timestamp", "received_at")
    rows = messages_to_observations(received, keep=("received_at",))
    known = F.col("aircraft_id").isNotNull() & F.col("observed_at").isNotNull()
    flying = F.when(is_complete() & is_airborne(), F.struct("altitude_m", "speed_ms", "latitude", "longitude"))
    # Records without an aircraft or a time still tell how late it is.
    return rows.groupBy(
        F.when(known, F.col("aircraft_id")).alias("aircraft_id"), F.when(known, F.floor(F.col("observed_at") / gap_s)).alias("span")
    ).agg(
        F.min("observed_at").alias("first_at"),
        F.max(F.struct("observed_at", flying.alias("flying"))).alias("last"),
        F.max("received_at").alias("received_at"),
    )


def lost_contact_alerts(summaries: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Aircraft last seen in the air that then sent nothing for more than ``gap_s`` seconds, and when they came back.

    Takes all updates that ``contact_summaries`` gave so far, with the same gap. An
    aircraft that is still silent has no ``back_at``; its silence is measured against
    the newest record of the whole topic. An alert that a late record refutes is gone.
    """
    newest = summaries.agg(F.unix_seconds(F.max("received_at")).alias("now"))
    spans = summaries.where("aircraft_id is not null").groupBy("aircraft_id", "span").agg(
        F.min("first_at").alias("first_at"), F.max("last").alias("last")
    )
    following = F.lead("first_at").over(Window.partitionBy("aircraft_id").orderBy("span"))
    ends = spans.withColumn("back_at", following).where("last.flying is not null").crossJoin(F.broadcast(newest))  # one row
    return ends.where(F.coalesce("back_at", "now") - F.col("last.observed_at") > gap_s).select(
        "aircraft_id",
        F.col("last.observed_at").alias("last_seen_at"),
        "back_at",
        "last.flying.latitude",
        "last.flying.longitude",
        "last.flying.altitude_m",
    )


def spoilt_messages(records: DataFrame) -> DataFrame:
    """Topic records whose content an observation loses, with their original bytes.

    ``lost_fields`` names the number fields that hold something other than a
    number of their type. It is NULL for a record that is no JSON object at all.
    Copies of a record, equal in topic, partition and offset, give one row; only
    spoilt records are shuffled for that.
    """
    texts = T.StructType([T.StructField(name, T.StringType()) for name in (*_NUMBER_FIELDS, _BROKEN)])
    payload = decode_payload("value")
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "columnNameOfCorruptRecord": _BROKEN}
    parsed = records.select(
        "topic", "partition", "offset", "value",
        payload.alias("payload"),
        parse_json(payload).alias("message"),
        F.from_json(payload, texts, options).alias("texts"),
    )
    typed = message_fields(F.col("message"), F.col("payload"))
    lost = F.array_compact(
        F.array(*[F.when(F.col(f"texts.{name}").isNotNull() & typed[name].isNull(), name) for name in _NUMBER_FIELDS])
    )
    unreadable = F.col("texts").isNull() | F.col(f"texts.{_BROKEN}").isNotNull()
    nothing = F.lit(None).cast("array<string>")
    # Exploding an array of one or no row filters without parsing a payload twice.
    spoilt = F.when(unreadable, F.array(nothing)).when(F.size(lost) > 0, F.array(lost))
    marked = parsed.select("topic", "partition", "offset", "value", F.explode(spoilt).alias("lost_fields"))
    return marked.dropDuplicates(["topic", "partition", "offset"])


def repaired_messages(spoilt: DataFrame) -> DataFrame:
    """Add ``reading`` to spoilt records: the observation with formatting faults mended, NULL if that recovers nothing.

    A list of a single object counts as that object, a decimal number in quotation
    marks as that number, and a time with a fraction is rounded down. Fields that
    hold anything else stay NULL.
    """
    payload = decode_payload("value")
    single = F.size(F.from_json(payload, "array<string>")) == 1
    inner = F.regexp_extract(payload, r"(?s)^\s*+\[\s*+(\{.*\})\s*+\]\s*+$", 1)
    wrapped = payload.rlike(r"^\s*\[")
    opened = spoilt.withColumn("wrapped", wrapped).withColumn("payload", F.when(~wrapped, payload).when(single, inner))
    texts = T.StructType([T.StructField(name, T.StringType()) for name in (*_NUMBER_FIELDS, _BROKEN)])
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "columnNameOfCorruptRecord": _BROKEN}
    opened = opened.withColumn("message", parse_json("payload")).withColumn("texts", F.from_json("payload", texts, options))

    fields, gained = [], []
    for wire, typed in message_fields(F.col("message"), F.col("payload")).items():
        value = typed
        if wire in _NUMBER_FIELDS:
            text = F.col(f"texts.{wire}")
            kind = MESSAGE_SCHEMA[wire].dataType
            number = F.floor(text.try_cast("decimal(38,18)")).try_cast(kind) if kind == T.LongType() else text.try_cast(kind)
            value = F.coalesce(typed, F.when(text.rlike(DECIMAL_TEXT), number))
        fields.append(value.alias(dict(MESSAGE_FIELDS)[wire]))
        gained.append(value.isNotNull() & (F.col("wrapped") | typed.isNull()))
    whole = F.col("texts").isNotNull() & F.col(f"texts.{_BROKEN}").isNull()
    reading = F.when(whole & reduce(Column.__or__, gained), F.struct(*fields))
    return opened.select(*spoilt.columns, reading.alias("reading"))
