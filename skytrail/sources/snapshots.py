"""Landed state-API snapshots, read against a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail.schema import SNAPSHOT_SCHEMA


def _schema(time_field: str) -> T.StructType:
    if time_field == "captured_at":
        return SNAPSHOT_SCHEMA
    return T.StructType(
        [f if f.name != "captured_at" else T.StructField(time_field, f.dataType) for f in SNAPSHOT_SCHEMA.fields]
    )


def _reader(reader, glob: str | None, fmt: str, time_field: str):
    reader = reader.schema(_schema(time_field)).format(fmt).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def _named(df: DataFrame, time_field: str) -> DataFrame:
    if time_field == "captured_at":
        return df
    return df.select("snapshot_id", F.col(time_field).alias("captured_at"), "states")


def snapshot_scan(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    fmt: str = "parquet",
    time_field: str = "captured_at",
) -> DataFrame:
    """All landed snapshots under ``path`` as a batch.

    ``fmt`` is ``parquet`` or ``json`` (one API response per line; JSON numbers
    and booleans in the state vectors are read as their text). ``time_field``
    names the response's time field when it is not ``captured_at`` (the state
    API itself calls it ``time``); it is returned as ``captured_at``.
    """
    return _named(_reader(spark.read, glob, fmt, time_field).load(path), time_field)


def snapshot_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    time_field: str = "captured_at",
) -> DataFrame:
    """Newly landed snapshot files below the folder ``path`` (sub-folders
    included) as a stream."""
    reader = _reader(spark.readStream, glob, fmt, time_field)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _named(reader.load(path), time_field)
