"""Jobs over the raw Bronze layer: counts, filters, inspection, discard audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail import operators as ops
from skytrail.jobs.sql import AIRBORNE_PREDICATE, SILVER_FROM_BRONZE, USABLE_ROWS_PREDICATE
from skytrail.jobs.tables import BRONZE_TABLE, bronze, table_path
from skytrail.plans import compaction, layers
from skytrail.sources.layers import bronze_scan
from skytrail.workspace import fresh_folder


def bronze_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of Bronze, repeats and all-NULL rows included."""
    return ops.row_count(bronze(spark, source_dir))


BRONZE_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM bronze_positions"


def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows whose latitude, longitude, altitude and speed are all
    present and not NaN; repeats stay."""
    return ops.drop_incomplete(bronze(spark, source_dir))


COMPLETE_ROWS_SQL = f"SELECT * FROM bronze_positions WHERE {USABLE_ROWS_PREDICATE}"


def filter_airborne(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete Bronze rows with altitude and speed strictly above zero; no dedup."""
    return ops.filter_airborne(ops.drop_incomplete(bronze(spark, source_dir)))


AIRBORNE_ROWS_SQL = f"SELECT * FROM bronze_positions WHERE {USABLE_ROWS_PREDICATE} AND {AIRBORNE_PREDICATE}"


def filter_bbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw positions inside the regional corridor, latitude -55..13 and
    longitude -85..-65, bounds included."""
    return ops.filter_bbox(bronze(spark, source_dir))


CORRIDOR_ROWS_SQL = """
SELECT * FROM bronze_positions
WHERE latitude BETWEEN -55 AND 13 AND longitude BETWEEN -85 AND -65
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""


def inspect_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 newest raw observations; the row count goes to the log. Stops
    with a clear error when Bronze is missing or unreadable."""
    return layers.inspect_bronze(spark, table_path(source_dir, BRONZE_TABLE), 20).newest


NEWEST_BRONZE_ROWS_SQL = """
SELECT * FROM bronze_positions
ORDER BY observed_at DESC NULLS LAST, aircraft_id ASC NULLS LAST, callsign ASC NULLS LAST,
         country ASC NULLS LAST, longitude ASC NULLS LAST, latitude ASC NULLS LAST,
         altitude_m ASC NULLS LAST, speed_ms ASC NULLS LAST
LIMIT 20
"""


def discard_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, kept and discarded row counts of the Silver rebuild."""
    return ops.discard_audit(bronze(spark, source_dir))


DISCARD_COUNTS_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()}
SELECT raw_rows, kept_rows, raw_rows - kept_rows AS discarded_rows
FROM (SELECT count(*) AS raw_rows FROM bronze_positions) b,
     (SELECT count(*) AS kept_rows FROM silver) s
"""


def discard_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows dropped by the Silver rebuild, per cause (incomplete,
    grounded, duplicate), beside the kept and raw counts."""
    return ops.discard_causes(bronze(spark, source_dir))


DISCARD_CAUSES_SQL = f"""
WITH flagged AS (
  SELECT aircraft_id, observed_at,
         CASE WHEN NOT ({USABLE_ROWS_PREDICATE}) OR latitude IS NULL OR longitude IS NULL
                   OR altitude_m IS NULL OR speed_ms IS NULL THEN 0
              WHEN NOT ({AIRBORNE_PREDICATE}) THEN 1 ELSE 2 END AS cause
  FROM bronze_positions
), usable_keys AS (
  SELECT count(*) AS rows_in_key FROM flagged WHERE cause = 2 GROUP BY aircraft_id, observed_at
)
SELECT (SELECT count(*) FROM flagged) AS raw_rows,
       (SELECT count(*) FROM flagged WHERE cause = 0) AS incomplete_rows,
       (SELECT count(*) FROM flagged WHERE cause = 1) AS grounded_rows,
       (SELECT coalesce(sum(rows_in_key - 1), 0) FROM usable_keys) AS duplicate_rows,
       (SELECT count(*) FROM usable_keys) AS kept_rows
"""


def compact_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the Bronze layer anew in few large files; returns its rows, read back from them."""
    target = fresh_folder(spark, "compact_bronze")
    compaction.compact_bronze(spark, table_path(source_dir, BRONZE_TABLE), target)
    return bronze_scan(spark, target)
