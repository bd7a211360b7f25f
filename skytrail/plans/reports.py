"""The SQL reports over Silver.

Silver is exposed to SQL under a view name and each report is a query over
it, so the same text runs unchanged over the written Silver layer in any
Spark SQL session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytrail.functions import exact_mean_sql
from skytrail.sources.views import sql_view

SILVER_VIEW = "silver_observations"

# Report 1: countries with the most clean observations (rows, not aircraft).
TOP_COUNTRIES = """
SELECT country, count(*) AS observations
FROM {view}
GROUP BY country
ORDER BY observations DESC, country ASC NULLS LAST
LIMIT {n}
"""

# Report 2: the highest clean observations; an aircraft may appear repeatedly.
HIGHEST_OBSERVATIONS = """
SELECT callsign, country, altitude_m, speed_ms
FROM {view}
ORDER BY altitude_m DESC NULLS LAST, callsign ASC NULLS LAST, country ASC NULLS LAST,
         speed_ms ASC NULLS LAST
LIMIT {n}
"""

# Report 3: mean speed per country with more than a minimum of observations.
FASTEST_COUNTRIES = """
SELECT country, {mean} AS avg_speed_ms
FROM {view}
GROUP BY country
HAVING count(*) > {more_than}
ORDER BY avg_speed_ms DESC NULLS LAST, country ASC NULLS LAST
"""


def top_countries(silver: DataFrame, n: int = 5, view: str = SILVER_VIEW) -> DataFrame:
    return sql_view(silver, view, TOP_COUNTRIES.replace("{n}", str(int(n))))


def highest_observations(silver: DataFrame, n: int = 5, view: str = SILVER_VIEW) -> DataFrame:
    return sql_view(silver, view, HIGHEST_OBSERVATIONS.replace("{n}", str(int(n))))


def fastest_countries(silver: DataFrame, more_than: int = 5, view: str = SILVER_VIEW) -> DataFrame:
    """Uncapped; display it with ``operators.preview`` (20 rows)."""
    text = FASTEST_COUNTRIES.replace("{mean}", exact_mean_sql("speed_ms")).replace(
        "{more_than}", str(int(more_than))
    )
    return sql_view(silver, view, text)


def all_reports(silver: DataFrame, view: str = SILVER_VIEW) -> dict[str, DataFrame]:
    """The three reports over one Silver view, by name, in reading order."""
    return {
        "top_countries": top_countries(silver, 5, view),
        "highest_observations": highest_observations(silver, 5, view),
        "fastest_countries": fastest_countries(silver, 5, view),
    }
