"""Jobs about the traffic in the clean history, derived from the landed Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail import operators as ops
from skytrail.jobs.sql import SILVER_FROM_BRONZE
from skytrail.jobs.tables import bronze
from skytrail.operators import traffic
from skytrail.workspace import fresh_folder


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.clean_observations(bronze(spark, source_dir))


def close_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft that came within 9 km and 300 m of height of each other in the same ten seconds."""
    return traffic.close_encounters(_silver(spark, source_dir), within_s=10, height_m=300.0, reach_m=9000.0)


_PLACED = "aircraft_id IS NOT NULL AND observed_at IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"

# Metres to a neighbour whose columns end in its number.
_WAY_M = (
    "2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(lat{n} - latitude) / 2), 2)"
    " + cos(radians(latitude)) * cos(radians(lat{n})) * pow(sin(radians(lon{n} - longitude) / 2), 2))))"
)

NEAR_AIRCRAFT_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()},
placed AS (SELECT *, lower(aircraft_id) AS id FROM silver WHERE {_PLACED} AND isfinite(altitude_m)),
pairs AS (
  SELECT a.id AS aircraft_a, b.id AS aircraft_b, a.observed_at AS t, b.observed_at AS u,
         2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS d
  FROM placed a JOIN placed b ON b.observed_at BETWEEN a.observed_at - 10 AND a.observed_at + 10
  WHERE a.id < b.id AND abs(a.altitude_m - b.altitude_m) <= 300
)
SELECT aircraft_a, aircraft_b, count(*) AS near_pairs, min(least(t, u)) AS first_at, max(greatest(t, u)) AS last_at,
       min(d) AS min_distance_m
FROM pairs WHERE d <= 9000 GROUP BY 1, 2
"""


def position_at(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each aircraft was at every tenth minute."""
    return traffic.position_at(_silver(spark, source_dir), every_s=600, gap_s=1800)


TENTH_MINUTE_POSITIONS_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()},
legs AS (
  SELECT aircraft_id, observed_at AS t, latitude AS lat, longitude AS lon, lead(observed_at) OVER w AS u,
         lead(latitude) OVER w AS next_lat, lead(longitude) OVER w - longitude AS way
  FROM silver WHERE {_PLACED} WINDOW w AS (PARTITION BY aircraft_id ORDER BY observed_at)
), asked AS (
  SELECT *, unnest(generate_series(CAST(ceil(t / 600) AS BIGINT) * 600, CASE WHEN u - t <= 1800 THEN u - 1 ELSE t END, 600)) AS p
  FROM legs
), found AS (
  SELECT aircraft_id, p AS position_time, CASE WHEN p = t THEN lat ELSE lat + (next_lat - lat) * ((p - t) / (u - t)) END AS latitude,
         CASE WHEN p = t THEN lon ELSE lon + (way - 360 * CASE WHEN way >= 180 THEN 1 WHEN way < -180 THEN -1 ELSE 0 END) * ((p - t) / (u - t)) END AS x
  FROM asked
)
SELECT aircraft_id, position_time, latitude, CASE WHEN x >= 180 THEN x - 360 WHEN x < -180 THEN x + 360 ELSE x END AS longitude
FROM found
"""


def peak_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most aircraft of each country in the air at once, and when."""
    return traffic.peak_traffic(_silver(spark, source_dir), gap_s=1800)


BUSIEST_SECONDS_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()},
stays AS (
  SELECT country, observed_at AS t, lead(observed_at) OVER (PARTITION BY country, aircraft_id ORDER BY observed_at) AS u
  FROM silver WHERE aircraft_id IS NOT NULL AND observed_at IS NOT NULL
), changes AS (
  SELECT country, t, 1 AS change FROM stays
  UNION ALL SELECT country, CASE WHEN u - t <= 1800 THEN u ELSE t + 1 END, -1 FROM stays
), counts AS (
  SELECT DISTINCT country, t, sum(change) OVER (PARTITION BY country ORDER BY t) AS aircraft FROM changes
)
SELECT country, CAST(max(aircraft) AS BIGINT) AS peak_aircraft, arg_min(t, (-aircraft, t)) AS peak_at
FROM counts GROUP BY country
"""


def sensor_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean observations that can't be true: impossible positions, heights, speeds and jumps."""
    return traffic.sensor_anomalies(_silver(spark, source_dir))


IMPOSSIBLE_SIGHTINGS_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()},
neighbours AS (
  SELECT *, lag(observed_at) OVER w AS t0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0,
         lead(observed_at) OVER w AS t1, lead(latitude) OVER w AS lat1, lead(longitude) OVER w AS lon1
  FROM silver WHERE {_PLACED} WINDOW w AS (PARTITION BY aircraft_id ORDER BY observed_at)
), jumps AS (
  SELECT aircraft_id, observed_at FROM neighbours
  WHERE {_WAY_M.format(n=0)} > 400 * (observed_at - t0) AND {_WAY_M.format(n=1)} > 400 * (t1 - observed_at)
), judged AS (
  SELECT aircraft_id, observed_at, latitude, longitude, altitude_m, speed_ms,
         list_filter([CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'position' END,
                      CASE WHEN altitude_m > 20000 THEN 'altitude' END, CASE WHEN speed_ms > 400 THEN 'speed' END,
                      CASE WHEN (aircraft_id, observed_at) IN (SELECT (aircraft_id, observed_at) FROM jumps) THEN 'jump' END],
                     lambda fault: fault IS NOT NULL) AS faults
  FROM silver
)
SELECT * FROM judged WHERE len(faults) > 0
"""


def traffic_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations and different aircraft by hour of day, country and height band, with every subtotal."""
    return traffic.traffic_cube(_silver(spark, source_dir), band_m=3000)


TRAFFIC_SUBTOTALS_SQL = f"""
WITH {SILVER_FROM_BRONZE.strip()},
cells AS (
  SELECT aircraft_id, country, CAST((observed_at % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour,
         CASE WHEN isinf(altitude_m) THEN altitude_m ELSE altitude_m - altitude_m % 3000 END AS band_m
  FROM silver WHERE observed_at IS NOT NULL
)
SELECT grouping(hour) = 1 AS all_hours, grouping(country) = 1 AS all_countries, grouping(band_m) = 1 AS all_bands,
       hour, country, band_m, count(*) AS observations, count(DISTINCT aircraft_id) AS aircraft
FROM cells GROUP BY CUBE (hour, country, band_m) HAVING count(*) > 0
"""


def altitude_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 99th percentile of altitude per country for each day and for all days,
    answered from small summaries that are written first."""
    path = f"{fresh_folder(spark, 'altitude_quantiles')}/summaries"
    traffic.daily_altitudes(_silver(spark, source_dir)).write.parquet(path)
    return traffic.altitude_quantiles(spark.read.parquet(path))
