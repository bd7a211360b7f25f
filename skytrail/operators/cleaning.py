"""Cleaning: completeness and airborne filters, regional box, dedup."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail.schema import MEASURE_COLUMNS, SILVER_KEY

# Preference among readings of one aircraft in one second, strongest first:
# the highest altitude, then speed, latitude, longitude, callsign, country,
# NULL lowest. Rows equal in all of them are interchangeable.
SURVIVOR_ORDER = ("altitude_m", "speed_ms", "latitude", "longitude", "callsign", "country")

# The optimisation that plans the partial group limit before the shuffle.
GROUP_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def is_complete(columns: tuple[str, ...] | list[str] = MEASURE_COLUMNS) -> Column:
    """Every column present and not NaN. Written as explicit predicates so that
    the NOT NULL parts reach the Parquet reader as pushed filters."""
    parts = [F.col(c).isNotNull() & ~F.isnan(c) for c in columns]
    return reduce(lambda a, b: a & b, parts)


def is_airborne(
    altitude: str = "altitude_m", speed: str = "speed_ms", min_altitude: float = 0, min_speed: float = 0
) -> Column:
    """Altitude and speed strictly above their limits. NaN never passes (in
    Spark NaN compares above every number, so it is excluded explicitly)."""
    return (
        (F.col(altitude) > min_altitude)
        & (F.col(speed) > min_speed)
        & ~F.isnan(altitude)
        & ~F.isnan(speed)
    )


def drop_incomplete(df: DataFrame, columns: tuple[str, ...] | list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Keep rows whose measures are all present and not NaN; repeats stay."""
    return df.where(is_complete(columns))


def filter_airborne(
    df: DataFrame,
    min_altitude: float = 0,
    min_speed: float = 0,
    altitude: str = "altitude_m",
    speed: str = "speed_ms",
) -> DataFrame:
    """Keep rows of aircraft in the air: altitude and speed strictly above the
    limits. No upper bound, so +Infinity passes. Repeats stay."""
    return df.where(is_airborne(altitude, speed, min_altitude, min_speed))


def filter_bbox(
    df: DataFrame,
    lat_min: float = -55.0,
    lat_max: float = 13.0,
    lon_min: float = -85.0,
    lon_max: float = -65.0,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> DataFrame:
    """Keep positions inside a latitude/longitude box, bounds included. The
    defaults are the regional corridor of the feed (South America's west
    coast). NULL or NaN coordinates fail; nothing else is checked."""
    lat, lon = F.col(latitude), F.col(longitude)
    return df.where(
        lat.between(lat_min, lat_max)
        & lon.between(lon_min, lon_max)
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )


def dedup_observations(
    df: DataFrame,
    keys: tuple[str, ...] | list[str] = SILVER_KEY,
    order: tuple[str, ...] | list[str] = SURVIVOR_ORDER,
) -> DataFrame:
    """One row per key, NULL keys equal: the row greatest by ``order``, NULL lowest.

    Written as ``row_number() == 1`` so that Catalyst plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task keeps one row per
    key, so a key holding a large share of the rows never reaches one reduce
    task whole. The reduce side leaves rows sorted by aircraft and time, so a
    written Silver compresses well and its row groups carry narrow id ranges.
    The result does not depend on input order or partitioning.
    """
    threshold = df.sparkSession.conf.get(GROUP_LIMIT_THRESHOLD_KEY, "1000")
    if threshold is not None and int(threshold) < 1:
        logging.getLogger("skytrail").warning(
            "%s is %s: the dedup will not fold repeated keys before its shuffle, "
            "so a key holding many rows lands in one task",
            GROUP_LIMIT_THRESHOLD_KEY,
            threshold,
        )
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_survivor", F.row_number().over(w)).where("_survivor = 1").drop("_survivor")


def clean_observations(bronze: DataFrame, keys: tuple[str, ...] | list[str] = SILVER_KEY) -> DataFrame:
    """Silver rows from Bronze: complete, airborne, one per aircraft and second.

    The filters run before the dedup, so an unusable twin can never displace a
    usable reading. Rebuilding from the output gives the output again.
    """
    return dedup_observations(filter_airborne(drop_incomplete(bronze)), keys)
