"""Parquet layers: Bronze (appended), Silver and Gold (replaced in full)."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail.schema import OBSERVATION_SCHEMA
from skytrail.workspace import normalized


class LayerUnavailable(RuntimeError):
    """A layer is missing or cannot be read; nothing downstream was touched."""


def layer_scan(
    spark: SparkSession, path: str, schema: T.StructType | None = None, recursive: bool = False
) -> DataFrame:
    """Read a whole Parquet layer.

    Passing the layer's ``schema`` skips footer inference. ``recursive`` reads
    every data file below ``path`` (Bronze keeps one sub-folder per appended
    batch); it turns off partition discovery.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def bronze_scan(spark: SparkSession, path: str) -> DataFrame:
    """Bronze as typed observations: every data file below ``path``."""
    return layer_scan(spark, path, OBSERVATION_SCHEMA, recursive=True)


def guarded_scan(
    spark: SparkSession,
    path: str,
    required: tuple[str, ...] | list[str] = (),
    schema: T.StructType | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read a layer or stop with ``LayerUnavailable``.

    Fails when the path does not exist, holds no readable Parquet, or lacks a
    required column, so that a missing layer is never taken for an empty one
    by a later overwrite.
    """
    try:
        # The files' own schema (from a footer) is checked before the given
        # schema is imposed, so that foreign files are not read as NULLs. The
        # same relation is kept, so the layer is listed once.
        found = layer_scan(spark, path, None, recursive)
        columns = set(found.columns)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            raise LayerUnavailable(f"Layer not found: {path}") from e
        raise LayerUnavailable(f"Layer cannot be read: {path}: {e}") from e
    missing = [c for c in required if c not in columns]
    if schema is not None:
        missing += [f.name for f in schema.fields if f.name not in columns and f.name not in missing]
    if missing:
        raise LayerUnavailable(f"Layer {path} lacks columns {missing}")
    if schema is None:
        return found
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Parquet codec of the layers: zstd keeps Silver about a quarter smaller than
# Spark's default snappy at the same write and scan speed.
LAYER_COMPRESSION = "zstd"


def _writer(df: DataFrame, compression: str | None):
    writer = df.write
    if compression:
        writer = writer.option("compression", compression)
    return writer


def layer_overwrite(
    df: DataFrame,
    path: str,
    sources: tuple[str, ...] | list[str] = (),
    compression: str | None = LAYER_COMPRESSION,
) -> None:
    """Replace a layer in full with ``df``.

    ``sources`` are the paths ``df`` reads; overwriting one of them would
    delete the input before it is read, so that is refused. The replacement is
    not atomic: readers should not read the layer while it is rewritten.
    ``compression=None`` uses the session's Parquet codec.
    """
    target = normalized(path)
    for src in sources:
        s = normalized(src)
        if target == s or s.startswith(target + "/") or target.startswith(s + "/"):
            raise ValueError(f"Refusing to overwrite {path}: the job reads from {src}")
    _writer(df, compression).mode("overwrite").parquet(path)


def layer_append(
    df: DataFrame, path: str, label: str = "batch", compression: str | None = LAYER_COMPRESSION
) -> str:
    """Append ``df`` to a layer as a new sub-folder, never touching existing files.

    Returns the sub-folder written. Read the layer back with ``recursive``.
    """
    target = f"{path.rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"
    _writer(df, compression).mode("errorifexists").parquet(target)
    return target
