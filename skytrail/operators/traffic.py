"""Questions about the traffic in clean observations: who was where, and who came near whom.

All take Silver rows, one per aircraft and second. An aircraft or country that holds
a large share of the rows is split by time, so no task needs all of its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail.functions.geo import EARTH_RADIUS_M, distance_m, wrapped_longitude

DAY_S = 86_400
# Cells are this many times as wide as the distance looked for: wider ones hold more
# rows to compare, narrower ones need more copies of a row.
CELL_WIDTH = 4
# Items a quantile sketch keeps at its widest level; ranks are then off by about 0.15%.
SKETCH_ITEMS = 2000


def placed(silver: DataFrame) -> DataFrame:
    """Observations with an aircraft, a time and a position that exists."""
    return silver.where(
        "aircraft_id is not null and observed_at is not null and abs(latitude) <= 90 and abs(longitude) <= 180"
    )


def with_next(sightings: DataFrame, keys: list[str], columns: list[str], gap_s: int, part_s: int = 21_600) -> DataFrame:
    """Add ``next``: ``columns`` of the following sighting of the same key, if no more than ``gap_s`` seconds later.

    Each key is looked at in parts of ``part_s`` seconds. Rows soon after a part's end
    are shown to it too, so the gap between two parts needs no second pass.
    """
    part_s = max(part_s, gap_s)
    time = F.col("observed_at")
    own = time - F.pmod(time, F.lit(part_s))
    parts = F.when(time - own <= gap_s, F.array(own, own - part_s)).otherwise(F.array(own))
    shown = sightings.withColumn("part", F.explode(parts))
    following = F.lead(F.struct("observed_at", *columns)).over(Window.partitionBy(*keys, "part").orderBy("observed_at"))
    found = shown.withColumn("next", following).where(F.col("part") == own).drop("part")
    return found.withColumn("next", F.when(F.col("next.observed_at") - time <= gap_s, F.col("next")))


def with_neighbours(sightings: DataFrame, keys: list[str], columns: list[str], part_s: int = 21_600) -> DataFrame:
    """Add ``previous`` and ``next``: ``columns`` of the sightings before and after of the same key, however far away.

    Each key is looked at in parts of ``part_s`` seconds. Only the first and last rows
    of the parts are then put in order across them.
    """
    row = F.struct("observed_at", *columns)
    within = Window.partitionBy(*keys, "part").orderBy("observed_at")
    across = Window.partitionBy(*keys).orderBy("observed_at")
    rows = sightings.withColumn("part", F.floor(F.col("observed_at") / part_s))
    rows = rows.withColumns({"previous": F.lag(row).over(within), "next": F.lead(row).over(within)})
    edge = F.col("previous").isNull() | F.col("next").isNull()
    edges = rows.where(edge).withColumns(
        {"previous": F.coalesce("previous", F.lag(row).over(across)), "next": F.coalesce("next", F.lead(row).over(across))}
    )
    return rows.where(~edge).unionByName(edges).drop("part")


def sensor_anomalies(
    silver: DataFrame, altitude_m: float = 20_000.0, speed_ms: float = 400.0, jump_ms: float = 400.0, part_s: int = 21_600
) -> DataFrame:
    """Observations that can't be true, with their ``faults``: "position", "altitude", "speed" and "jump", in this order.

    A position jumps if both the way from the aircraft's sighting before and the way
    to the one after would need more than ``jump_ms``. Positions that don't exist are
    no neighbours, and neither they nor rows without an aircraft or a time jump.
    """
    off_earth = (F.abs("latitude") > 90) | (F.abs("longitude") > 180)
    comparable = ~off_earth & F.col("aircraft_id").isNotNull() & F.col("observed_at").isNotNull()
    rows = with_neighbours(
        silver.withColumn("comparable", comparable), ["aircraft_id", "comparable"], ["latitude", "longitude"], part_s
    )

    def too_far(other: str) -> Column:
        way = distance_m(F.col("latitude"), F.col("longitude"), F.col(f"{other}.latitude"), F.col(f"{other}.longitude"))
        return way > jump_ms * F.abs(F.col("observed_at") - F.col(f"{other}.observed_at"))

    faults = {
        "position": off_earth,
        "altitude": F.col("altitude_m") > altitude_m,
        "speed": F.col("speed_ms") > speed_ms,
        "jump": F.col("comparable") & too_far("previous") & too_far("next"),
    }
    found = F.array_compact(F.array(*[F.when(fault, name) for name, fault in faults.items()]))
    return rows.select(
        "aircraft_id", "observed_at", "latitude", "longitude", "altitude_m", "speed_ms", found.alias("faults")
    ).where(F.size("faults") > 0)


def position_at(silver: DataFrame, every_s: int = 600, gap_s: int = 1800) -> DataFrame:
    """Where each aircraft was at every multiple of ``every_s`` seconds.

    A sighting at that second is the answer. Otherwise the position lies between the
    sightings before and after, in proportion to time and the shorter way round, if
    they are at most ``gap_s`` seconds apart; else there is no row.
    """
    rows = with_next(placed(silver), ["aircraft_id"], ["latitude", "longitude"], gap_s)
    time, following = F.col("observed_at"), F.col("next.observed_at")
    first, last = time + F.pmod(-time, F.lit(every_s)), F.coalesce(following - 1, time)
    times = F.when(first <= last, F.sequence(first, last, F.lit(every_s).cast("long")))
    asked = rows.withColumn("position_time", F.explode(times))
    share = (F.col("position_time") - time) / (following - time)
    way = wrapped_longitude(F.col("next.longitude") - F.col("longitude"))

    def between(start: str, change: Column) -> Column:
        return F.when(F.col("position_time") == time, F.col(start)).otherwise(F.col(start) + change * share)

    return asked.select(
        "aircraft_id",
        "position_time",
        between("latitude", F.col("next.latitude") - F.col("latitude")).alias("latitude"),
        wrapped_longitude(between("longitude", way)).alias("longitude"),
    )


def peak_traffic(silver: DataFrame, gap_s: int = 1800, part_s: int = 3600) -> DataFrame:
    """Per country: the most aircraft in the air in one second, and the first such second.

    An aircraft is in the air from one sighting to the next if they are at most
    ``gap_s`` seconds apart. Takeoffs and landings are summed per second, then added
    up within parts of ``part_s`` seconds and across them, so that a country is never
    sorted as a whole.
    """
    rows = silver.where("aircraft_id is not null and observed_at is not null").select("country", "aircraft_id", "observed_at")
    rows = with_next(rows, ["country", "aircraft_id"], [], gap_s)
    end = F.coalesce(F.col("next.observed_at"), F.col("observed_at") + 1)
    changes = F.array(F.struct(F.col("observed_at").alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    changes = rows.select("country", F.inline(changes)).groupBy("country", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("part", F.col("at") - F.pmod("at", F.lit(part_s)))
    within = Window.partitionBy("country", "part").orderBy("at")
    running = changes.withColumn("aircraft", F.sum("change").over(within))
    # Earliest second of each part with its highest count; the parts before add to all of them.
    parts = running.groupBy("country", "part").agg(
        F.sum("change").alias("change"), F.max(F.struct("aircraft", (-F.col("at")).alias("at"))).alias("top")
    )
    before = Window.partitionBy("country").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tops = parts.select(
        "country",
        F.struct((F.col("top.aircraft") + F.coalesce(F.sum("change").over(before), F.lit(0))).alias("aircraft"), F.col("top.at").alias("at")).alias("top"),
    )
    best = tops.groupBy("country").agg(F.max("top").alias("top"))
    return best.select("country", F.col("top.aircraft").alias("peak_aircraft"), (-F.col("top.at")).alias("peak_at"))


def close_encounters(silver: DataFrame, within_s: int = 10, height_m: float = 300.0, reach_m: float = 9000.0) -> DataFrame:
    """Pairs of aircraft that came near each other in time, height and distance, bounds included.

    ``near_pairs`` counts the pairs of their observations that were near; ids that
    differ only in case are one aircraft. Space and time are divided into cells.
    Every observation lies in one, and is compared with those in the few cells that
    its surroundings touch: an equi-join, of which adaptive execution splits a
    crowded part. Cells of a latitude are as wide as its circle allows, also at the
    poles, and close at 180 degrees.
    """
    reach = math.degrees(reach_m / EARTH_RADIUS_M) * (1 + 1e-9)
    side, time_side, height_side = reach * CELL_WIDTH, within_s * CELL_WIDTH, height_m * CELL_WIDTH
    rows = placed(silver).where(F.abs("altitude_m") < float("inf")).select(
        F.lower("aircraft_id").alias("aircraft"), "observed_at", "latitude", "longitude", "altitude_m"
    )

    def cell(value: Column, width: float) -> Column:
        return F.floor(value / width)

    def steps(value: Column, around: float, width: float) -> Column:
        return F.explode(F.sequence(cell(value - around, width), cell(value + around, width)))

    time, longitude = F.col("observed_at"), F.col("longitude") + 180
    level = F.least("altitude_m", F.lit(1e9))  # cells beyond need no telling apart
    north = F.col("latitude") + 90
    # Cells around the circle of latitude of a band.
    columns = F.greatest(F.floor(F.cos(F.radians((F.col("band") + 0.5) * side - 90)) * 360 / side), F.lit(1))
    home = rows.select("*", cell(time, time_side).alias("moment"), cell(level, height_side).alias("level"), cell(north, side).alias("band"))
    home = home.withColumn("column", F.pmod(F.floor(longitude / 360 * columns), columns))

    sine = F.lit(math.sin(math.radians(reach))) / F.cos(F.radians("latitude"))
    aside = F.when(F.abs("latitude") + reach >= 90, F.lit(360.0)).otherwise(F.degrees(F.asin(sine)) * (1 + 1e-9))
    first, last = (F.floor((longitude + way) / 360 * columns) for way in (-aside, aside))
    touched = F.when(last - first >= columns, F.sequence(F.lit(0).cast("long"), columns - 1)).otherwise(F.sequence(first, last))
    around = rows.withColumn("moment", steps(time, within_s, time_side)).withColumn("level", steps(level, height_m, height_side))
    around = around.withColumn("band", steps(north, reach, side))
    around = around.withColumn("column", F.explode(touched)).withColumn("column", F.pmod("column", columns))

    a, b = around.alias("a"), home.alias("b")
    distance = distance_m(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("moment", "level", "band", "column")]
    near = a.join(b, [*same_cell, F.col("a.aircraft") < F.col("b.aircraft")]).where(
        (F.abs(F.col("a.observed_at") - F.col("b.observed_at")) <= within_s)
        & (F.abs(F.col("a.altitude_m") - F.col("b.altitude_m")) <= height_m)
        & (distance <= reach_m)
    )
    return near.groupBy(F.col("a.aircraft").alias("aircraft_a"), F.col("b.aircraft").alias("aircraft_b")).agg(
        F.count("*").alias("near_pairs"),
        F.min(F.least("a.observed_at", "b.observed_at")).alias("first_at"),
        F.max(F.greatest("a.observed_at", "b.observed_at")).alias("last_at"),
        F.min(distance).alias("min_distance_m"),
    )


def traffic_cube(silver: DataFrame, band_m: int = 3000) -> DataFrame:
    """Observations and different aircraft by hour of day, country and height band, with all subtotals.

    ``all_hours``, ``all_countries`` and ``all_bands`` mark the columns that a row sums
    over, which tells them from NULL countries. Repeated sightings of an aircraft in
    a cell are folded before the eight levels are made.
    """
    height = F.col("altitude_m")
    infinite = height == float("inf")
    cells = silver.where("observed_at is not null").groupBy(
        F.floor(F.pmod("observed_at", F.lit(DAY_S)) / 3600).cast("int").alias("hour"),
        "country",
        F.when(infinite, height).otherwise(height - height % band_m).alias("band_m"),
        "aircraft_id",
    ).agg(F.count("*").alias("n"))
    totals = cells.cube("hour", "country", "band_m").agg(
        *((F.grouping(c) == 1).alias(mark) for c, mark in (("hour", "all_hours"), ("country", "all_countries"), ("band_m", "all_bands"))),
        F.sum("n").alias("observations"),
        F.countDistinct("aircraft_id").alias("aircraft"),
    )
    return totals.select("all_hours", "all_countries", "all_bands", "hour", "country", "band_m", "observations", "aircraft")


def daily_altitudes(silver: DataFrame) -> DataFrame:
    """A small summary of altitudes per country and UTC day, from which any span of days can be answered."""
    day = F.col("observed_at") - F.pmod("observed_at", F.lit(DAY_S))
    return silver.where("observed_at is not null").groupBy("country", day.alias("day_start")).agg(
        F.count("*").alias("observations"), F.kll_sketch_agg_double("altitude_m", SKETCH_ITEMS).alias("altitudes")
    )


def altitude_quantiles(summaries: DataFrame, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Median and 99th percentile of altitude per country and day, and over all days of the span.

    Takes ``daily_altitudes``, never the observations. ``first_day`` and ``last_day``
    are the first seconds of days, both included. The row of the whole span has no
    ``day_start``.
    """
    days = summaries
    if first_day is not None:
        days = days.where(F.col("day_start") >= first_day)
    if last_day is not None:
        days = days.where(F.col("day_start") <= last_day)
    span = days.groupBy("country").agg(
        F.lit(None).cast("long").alias("day_start"),
        F.sum("observations").alias("observations"),
        F.kll_merge_agg_double("altitudes", SKETCH_ITEMS).alias("altitudes"),
    )
    quantile = lambda share, name: F.kll_sketch_get_quantile_double("altitudes", F.lit(share)).alias(name)
    return days.unionByName(span).select(
        "country", "day_start", "observations", quantile(0.5, "median_m"), quantile(0.99, "p99_m")
    )
