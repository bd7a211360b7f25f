"""Jobs rebuilding and publishing the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail import operators as ops
from skytrail.jobs.sql import GOLD_FROM_SILVER, SILVER_FROM_BRONZE
from skytrail.jobs.tables import BRONZE_TABLE, bronze, table_path
from skytrail.plans import layers
from skytrail.schema import SUMMARY_SCHEMA
from skytrail.sources.jdbc import jdbc_read
from skytrail.workspace import fresh_folder

# Where publish_gold sends Gold. Set these in the session configuration; the
# default is an embedded in-memory Derby database, which only this JVM sees.
SERVING_URL_KEY = "spark.skytrail.serving.url"
SERVING_TABLE_KEY = "spark.skytrail.serving.table"
SERVING_USER_KEY = "spark.skytrail.serving.user"
SERVING_PASSWORD_KEY = "spark.skytrail.serving.password"
SERVING_DRIVER_KEY = "spark.skytrail.serving.driver"
DEFAULT_SERVING_URL = "jdbc:derby:memory:skytrail_serving;create=true"
DEFAULT_SERVING_TABLE = "flight_summary"


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Silver from all of Bronze into a fresh layer, log the raw, kept
    and discarded counts and the 10 newest rows; returns Silver as written."""
    ws = fresh_folder(spark, "build_silver")
    built = layers.build_silver(spark, table_path(source_dir, BRONZE_TABLE), f"{ws}/silver")
    return built.silver


SILVER_ROWS_SQL = f"WITH {SILVER_FROM_BRONZE.strip()} SELECT * FROM silver"


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Silver, then Gold from the written Silver; returns Gold as written."""
    ws = fresh_folder(spark, "build_gold")
    _, gold = layers.refresh_layers(
        spark, table_path(source_dir, BRONZE_TABLE), f"{ws}/silver", f"{ws}/gold"
    )
    return gold


GOLD_ROWS_SQL = f"WITH {SILVER_FROM_BRONZE.strip()}, {GOLD_FROM_SILVER.strip()} SELECT * FROM gold"


def refresh_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and then Gold from the whole of Bronze in one run, both written;
    returns Gold as written."""
    ws = fresh_folder(spark, "refresh_layers")
    _, gold = layers.refresh_layers(
        spark, table_path(source_dir, BRONZE_TABLE), f"{ws}/silver", f"{ws}/gold"
    )
    return gold


def serving_target(spark: SparkSession) -> tuple[str, str, dict[str, str]]:
    """Serving database address, table and connection properties from the
    session configuration."""
    url = spark.conf.get(SERVING_URL_KEY, DEFAULT_SERVING_URL)
    table = spark.conf.get(SERVING_TABLE_KEY, DEFAULT_SERVING_TABLE)
    props = {}
    for key, prop in ((SERVING_USER_KEY, "user"), (SERVING_PASSWORD_KEY, "password"), (SERVING_DRIVER_KEY, "driver")):
        value = spark.conf.get(key, None)
        if value:
            props[prop] = value
    return url, table, props


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Gold, copy it whole into the serving table (replacing its
    content) and return what the table holds afterwards."""
    ws = fresh_folder(spark, "publish_gold")
    gold_path = f"{ws}/gold"
    _, gold = layers.refresh_layers(spark, table_path(source_dir, BRONZE_TABLE), f"{ws}/silver", gold_path)
    first, last = gold.agg(F.min("last_seen_at"), F.max("last_seen_at")).first()
    url, table, props = serving_target(spark)
    layers.publish_gold(spark, gold_path, url, table, props)
    split = None if first is None else ("last_seen_at", first, last)
    return jdbc_read(spark, url, table, props, SUMMARY_SCHEMA, split)


PUBLISHED_GOLD_ROWS_SQL = GOLD_ROWS_SQL


def latest_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 newest Silver rows, newest first, ties by aircraft. Only rows as
    new as the tenth newest key reach the dedup shuffle."""
    usable = ops.filter_airborne(ops.drop_incomplete(bronze(spark, source_dir)))
    return ops.latest_silver(ops.dedup_observations(ops.top_candidates(usable, 10, "observed_at")), 10)


NEWEST_SILVER_ROWS_SQL = (
    f"WITH {SILVER_FROM_BRONZE.strip()} SELECT * FROM silver "
    "ORDER BY observed_at DESC NULLS LAST, aircraft_id ASC NULLS LAST LIMIT 10"
)
