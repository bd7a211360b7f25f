"""Counts, group filters and top-k selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrail.functions import exact_mean
from skytrail.operators.cleaning import is_airborne, is_complete
from skytrail.schema import OBSERVATION_COLUMNS, SILVER_KEY


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row with the number of rows, repeats and all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def discard_audit(bronze: DataFrame, keys: tuple[str, ...] | list[str] = SILVER_KEY) -> DataFrame:
    """Raw, kept and discarded row counts of the Silver rebuild, in one job.

    Kept rows are the usable (complete, airborne) rows counted once per key.
    Rows are grouped by (key if usable, usable flag): every unusable row falls
    into one group that the map-side partial aggregate folds to a single row
    per task, so only usable keys cross the shuffle, and only once per task.
    """
    kept = is_complete() & is_airborne()
    per_key = bronze.groupBy(
        *[F.when(kept, F.col(k)).alias(k) for k in keys], kept.alias("_kept")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("raw_rows"),
        F.count_if("_kept").alias("kept_rows"),
    )
    return totals.select(
        "raw_rows", "kept_rows", (F.col("raw_rows") - F.col("kept_rows")).alias("discarded_rows")
    )


def discard_causes(bronze: DataFrame, keys: tuple[str, ...] | list[str] = SILVER_KEY) -> DataFrame:
    """Bronze rows by what the Silver rebuild does with them, in one job.

    ``incomplete_rows`` lack a measure or hold NaN; ``grounded_rows`` are
    complete but not above zero altitude and speed; ``duplicate_rows`` are
    usable rows that lose to another reading of the same aircraft and second;
    ``kept_rows`` are the Silver rows. The four add up to ``raw_rows``.
    Unusable rows collapse into two groups folded map-side, so only usable
    keys cross the shuffle.
    """
    complete = is_complete()
    usable = complete & is_airborne()
    cause = F.when(~complete, F.lit(0)).when(~usable, F.lit(1)).otherwise(F.lit(2))
    per_key = bronze.groupBy(
        *[F.when(usable, F.col(k)).alias(k) for k in keys], cause.alias("_cause")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    c, n = F.col("_cause"), F.col("_rows")
    totals = per_key.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum(F.when(c == 0, n)), F.lit(0)).alias("incomplete_rows"),
        F.coalesce(F.sum(F.when(c == 1, n)), F.lit(0)).alias("grounded_rows"),
        F.coalesce(F.sum(F.when(c == 2, n - 1)), F.lit(0)).alias("duplicate_rows"),
        F.count_if(c == 2).alias("kept_rows"),
    )
    return totals


def country_traffic(silver: DataFrame, country: str = "country") -> DataFrame:
    """Observations per country (rows, not distinct aircraft); NULL is a group."""
    return silver.groupBy(country).agg(F.count(F.lit(1)).alias("observations"))


def country_speed(silver: DataFrame, country: str = "country", speed: str = "speed_ms") -> DataFrame:
    """Exact mean speed per country, rounded half away from zero to 2 places."""
    return silver.groupBy(country).agg(exact_mean(speed).alias("avg_speed_ms"))


def filter_groups(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    aggregates: list[Column],
    more_than: int = 5,
) -> DataFrame:
    """``GROUP BY keys ... HAVING count(*) > more_than``: the aggregates of the
    groups holding strictly more than ``more_than`` rows. The row count rides
    along in the same hash aggregate, so a large group is folded map-side."""
    counted = df.groupBy(*keys).agg(*aggregates, F.count(F.lit(1)).alias("_group_rows"))
    return counted.where(F.col("_group_rows") > more_than).drop("_group_rows")


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``. Planned as a per-partition top-k
    merged once (``TakeOrderedAndProject``), never a global sort."""
    return df.orderBy(*order).limit(n)


def latest_bronze(bronze: DataFrame, n: int = 20) -> DataFrame:
    """Newest raw observations, every column. Newest time first, NULL times
    last, the other columns ascending with NULL last as tie-breaks (NaN sorts
    above every number)."""
    order = [F.col("observed_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in OBSERVATION_COLUMNS if c != "observed_at"
    ]
    return top_n(bronze, n, order)


def latest_silver(silver: DataFrame, n: int = 10) -> DataFrame:
    """Newest clean observations. Silver is unique on (aircraft, second), so the
    order (time descending, then aircraft ascending, NULL last) is total."""
    order = [F.col("observed_at").desc_nulls_last(), F.col("aircraft_id").asc_nulls_last()]
    return top_n(silver, n, order)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Cap a result for display."""
    return df.limit(n)
