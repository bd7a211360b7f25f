"""Names of the landed tables and where a job finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail.sources.layers import bronze_scan

BRONZE_TABLE = "bronze_positions"
MESSAGES_TABLE = "position_messages"
SNAPSHOTS_TABLE = "state_snapshots"


def table_path(source_dir: str, name: str) -> str:
    """A table's path: a single Parquet file or a folder of part files."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed Bronze layer as typed observations."""
    return bronze_scan(spark, table_path(source_dir, BRONZE_TABLE))
