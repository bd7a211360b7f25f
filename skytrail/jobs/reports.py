"""Report jobs over Silver (derived from Bronze in the same plan)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail import operators as ops
from skytrail.jobs.sql import GOLD_FROM_SILVER, SILVER_FROM_BRONZE, TWO_PLACE_MEAN_SPEED
from skytrail.jobs.tables import bronze
from skytrail.plans import reports


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.clean_observations(bronze(spark, source_dir))


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 1: the five countries with the most clean observations."""
    return reports.top_countries(_silver(spark, source_dir), 5)


TOP_COUNTRIES_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()}
SELECT country, count(*) AS observations FROM silver
GROUP BY country ORDER BY observations DESC, country ASC NULLS LAST LIMIT 5
"""


def highest_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 2: callsign, country, altitude and speed of the five highest
    clean observations. Only Silver rows that can rank are built: rows below
    the altitude threshold of the highest keys never reach the dedup shuffle."""
    usable = ops.filter_airborne(ops.drop_incomplete(bronze(spark, source_dir)))
    silver_top = ops.dedup_observations(ops.top_candidates(usable, 5, "altitude_m"))
    return reports.highest_observations(silver_top, 5)


HIGHEST_OBSERVATIONS_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()}
SELECT callsign, country, altitude_m, speed_ms FROM silver
ORDER BY altitude_m DESC, callsign ASC NULLS LAST, country ASC NULLS LAST, speed_ms ASC
LIMIT 5
"""


def fastest_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 3: mean speed of every country with more than five clean
    observations, fastest first."""
    return reports.fastest_countries(_silver(spark, source_dir), 5)


FASTEST_COUNTRIES_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()}
SELECT country, {TWO_PLACE_MEAN_SPEED} AS avg_speed_ms FROM silver
GROUP BY country HAVING count(*) > 5
ORDER BY avg_speed_ms DESC, country ASC NULLS LAST
"""


def country_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean observations per country, every country."""
    return ops.country_traffic(_silver(spark, source_dir))


COUNTRY_TRAFFIC_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()}
SELECT country, count(*) AS observations FROM silver GROUP BY country
"""


def country_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean clean speed per country, every country."""
    return ops.country_speed(_silver(spark, source_dir))


COUNTRY_SPEED_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()}
SELECT country, {TWO_PLACE_MEAN_SPEED} AS avg_speed_ms FROM silver GROUP BY country
"""


def altitude_speed_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of maximum altitude and mean speed over Gold rows."""
    return ops.altitude_speed_correlation(ops.aircraft_summary(_silver(spark, source_dir)))


ALTITUDE_SPEED_CORRELATION_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()}, {GOLD_FROM_SILVER.strip()},
finite AS (SELECT * FROM gold WHERE isfinite(max_altitude_m) AND isfinite(avg_speed_ms))
SELECT CASE WHEN count(*) >= 2 THEN
         covar_pop(max_altitude_m, avg_speed_ms)
         / nullif(stddev_pop(max_altitude_m) * stddev_pop(avg_speed_ms), 0) END AS correlation
FROM finite
"""
