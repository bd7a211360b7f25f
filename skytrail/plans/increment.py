"""Gold kept up to date with new observations, without a rebuild from the whole history.

A standing folder holds ``history``, the clean observations in one sub-folder per
version, and ``gold``, one sub-folder per version with the summaries as parts that can
be merged. Each micro-batch of new observations makes the next version of both, and
nothing older is changed: a batch that failed midway is simply made again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.functions import last_position, last_seen, max_altitude, mean_of_parts_sql, mean_parts_sql, sightings
from skytrail.operators import clean_observations, dedup_observations, messages_to_observations
from skytrail.operators.cleaning import SURVIVOR_ORDER
from skytrail.schema import GOLD_KEY, OBSERVATION_SCHEMA, SILVER_KEY, SUMMARY_COLUMNS
from skytrail.sources.layers import LAYER_COMPRESSION
from skytrail.streaming import micro_batch_run
from skytrail.streaming.sink import trigger_options
from skytrail.workspace import path_exists, write_committed

_SPEED_PARTS = mean_parts_sql("speed_ms")


def summary_parts(silver: DataFrame) -> DataFrame:
    """Summaries per aircraft, callsign and country, with the mean speed still in parts."""
    latitude, longitude = last_position()
    return silver.groupBy(*GOLD_KEY).agg(
        max_altitude().alias("max_altitude_m"),
        sightings().alias("sightings"),
        last_seen().alias("last_seen_at"),
        latitude.alias("last_latitude"),
        longitude.alias("last_longitude"),
        *(F.expr(part).alias(name) for name, part in _SPEED_PARTS.items()),
    )


def merged_parts(parts: DataFrame) -> DataFrame:
    """One summary per group from several over different observations."""
    latitude, longitude = last_position("last_latitude", "last_longitude", "last_seen_at")
    merged = parts.groupBy(*GOLD_KEY).agg(
        F.max("max_altitude_m").alias("max_altitude_m"),
        F.sum("sightings").alias("sightings"),
        F.max("last_seen_at").alias("last_seen_at"),
        latitude.alias("last_latitude"),
        longitude.alias("last_longitude"),
        *(F.sum(name).alias(name) for name in _SPEED_PARTS),
    )
    return merged.select(*(F.col(f.name).cast(f.dataType) for f in parts.schema))


def gold_from_parts(parts: DataFrame) -> DataFrame:
    mean = mean_of_parts_sql({name: name for name in _SPEED_PARTS})
    return parts.withColumn("avg_speed_ms", F.expr(mean)).select(*SUMMARY_COLUMNS)


def _matching(rows: DataFrame, keys: DataFrame, names: tuple[str, ...], how: str) -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) their key in ``keys``; NULLs are equal."""
    a, b = rows.alias("a"), keys.select(*names).distinct().alias("b")
    same: list[Column] = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in names]
    return a.join(b, reduce(Column.__and__, same), how)


def _version(folder: str, layer: str, n: int) -> str:
    return f"{folder}/{layer}/version-{n:012d}"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write one version, over what a failed attempt may have left of it."""
    df.write.mode("overwrite").option("compression", LAYER_COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def start_gold(bronze: DataFrame, folder: str) -> None:
    """Make version 0 from the whole of Bronze, unless the folder has one."""
    if not write_committed(bronze.sparkSession, _version(folder, "gold", 0)):
        history = _write(clean_observations(bronze), _version(folder, "history", 0))
        _write(summary_parts(history), _version(folder, "gold", 0))


def take_in(observations: DataFrame, folder: str, version: int) -> None:
    """Make ``version`` of history and Gold from the one before and new observations.

    Groups that only gain sightings are merged with the summary of the new ones. A
    new observation can also displace one of the same aircraft and second. Groups
    that lose a sighting so are summarised anew, from the history of their aircraft.
    The history is read only within the times of the new observations otherwise.
    """
    spark = observations.sparkSession
    if write_committed(spark, _version(folder, "gold", version)):
        return
    gold = spark.read.parquet(_version(folder, "gold", version - 1))
    history = spark.read.schema(OBSERVATION_SCHEMA).parquet(*(_version(folder, "history", n) for n in range(version)))
    new = _write(clean_observations(observations), _version(folder, "new", version))

    first, last = new.agg(F.min("observed_at"), F.max("observed_at")).first()
    span = F.col("observed_at").isNull() if first is None else F.col("observed_at").between(first, last) | F.col("observed_at").isNull()
    standing = dedup_observations(_matching(history.where(span), new, SILVER_KEY, "left_semi"))
    both = standing.withColumn("standing", F.lit(1)).unionByName(new.withColumn("standing", F.lit(0)))
    kept = dedup_observations(both, order=(*SURVIVOR_ORDER, "standing"))
    added = _write(kept.where("standing = 0").drop("standing"), _version(folder, "history", version))

    displaced = _write(_matching(standing, added, SILVER_KEY, "left_semi").select(*GOLD_KEY).distinct(), _version(folder, "displaced", version))
    gained = _matching(gold.unionByName(summary_parts(added)), displaced, GOLD_KEY, "left_anti")
    result = merged_parts(gained)
    if not displaced.isEmpty():
        of_aircraft = _matching(history.unionByName(added), displaced, ("aircraft_id",), "left_semi")
        redone = summary_parts(_matching(dedup_observations(of_aircraft), displaced, GOLD_KEY, "left_semi"))
        result = result.unionByName(redone)
    _write(result, _version(folder, "gold", version))


def newest_version(spark: SparkSession, checkpoint: str) -> int:
    """Versions that the batches recorded in a stream's checkpoint have made."""
    if not path_exists(spark, f"{checkpoint}/commits"):
        return 0
    names = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select(F.regexp_extract("path", r"([0-9]+)$", 1).try_cast("long"))
    return 1 + max((row[0] for row in names.collect() if row[0] is not None), default=-1)


def gold_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of Gold to insert, update or delete to turn ``before`` into ``after``.

    ``change`` says which. A deleted row has only its key.
    """
    a, b = before.withColumn("found", F.lit(True)).alias("a"), after.withColumn("found", F.lit(True)).alias("b")
    values = [c for c in SUMMARY_COLUMNS if c not in GOLD_KEY]
    both = a.join(b, reduce(Column.__and__, (F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in GOLD_KEY)), "full_outer")
    equal = reduce(Column.__and__, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in values))
    change = F.when(F.col("a.found").isNull(), "insert").when(F.col("b.found").isNull(), "delete").when(~equal, "update")
    keys = (F.when(F.col("b.found"), F.col(f"b.{k}")).otherwise(F.col(f"a.{k}")).alias(k) for k in GOLD_KEY)
    return both.select(*keys, change.alias("change"), *(F.col(f"b.{c}") for c in values)).where("change is not null")


def gold_increment(bronze: DataFrame, records: DataFrame, folder: str, trigger: str | None = "available_now") -> DataFrame:
    """Take the topic's new ``records`` (a stream) into the standing Gold; returns what changed in it.

    The first run starts the folder from ``bronze``. Later runs go on from the records
    counted so far, whose offsets the checkpoint in the folder keeps.
    """
    spark, checkpoint = bronze.sparkSession, f"{folder}/checkpoint"
    start_gold(bronze, folder)
    before = newest_version(spark, checkpoint)
    writer = messages_to_observations(records).writeStream.option("checkpointLocation", checkpoint)
    query = writer.trigger(**trigger_options(trigger)).foreachBatch(lambda batch, n: take_in(batch, folder, n + 1))
    micro_batch_run(query.start())
    after = newest_version(spark, checkpoint)
    layers = (gold_from_parts(spark.read.parquet(_version(folder, "gold", n))) for n in (before, after))
    return gold_changes(*layers)
