"""Merging the small files that streams leave in a layer."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.schema import OBSERVATION_SCHEMA
from skytrail.sources.layers import LAYER_COMPRESSION, bronze_scan
from skytrail.workspace import write_committed

# Folders of micro-batches, as the streaming sink names them.
BATCH_FOLDER = r"/(stream-[^/]+)-(\d{12})/[^/]*$"


class Compaction(NamedTuple):
    files_before: int
    files_after: int
    rows: int


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Path and size of each data file below ``path``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length")


def _content(rows: DataFrame) -> tuple:
    """Number of rows and a sum of their hashes, the same in any order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


@contextmanager
def _one_task_per(spark: SparkSession, file_bytes: int) -> Iterator[None]:
    """Have Spark give each task that scans files about ``file_bytes`` of them, however unequal they are.

    Coalescing evens out the number of scan tasks, not their bytes: the large files of an
    earlier compaction would all reach one task, and the small ones since the others. These
    settings hold for the whole session; the earlier ones return afterwards.
    """
    wanted = {
        "spark.sql.files.maxPartitionBytes": file_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
    }
    earlier = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in earlier.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def compact_bronze(spark: SparkSession, path: str, target: str, file_bytes: int = 512 * 2**20) -> Compaction:
    """Write the Bronze layer at ``path`` to the new folder ``target`` in files of about ``file_bytes``.

    Every row is kept as it is. The old layer stays untouched, so a failure
    midway loses nothing; it may be given up once this returns, which it only does
    after comparing the content of both. Stop the ingest stream meanwhile and
    start it again on ``target`` with the same checkpoint: the last batch of each
    stream is marked there as written, so it is not repeated.
    """
    files = _files(spark, path)
    files_before = files.count()
    batches = files.select(
        F.regexp_extract("path", BATCH_FOLDER, 1).alias("stream"), F.regexp_extract("path", BATCH_FOLDER, 2).alias("batch")
    )
    # One row per stream that ever wrote to the layer.
    last = [f"{r.stream}-{r.batch}" for r in batches.where("stream != ''").groupBy("stream").agg(F.max("batch").alias("batch")).collect()]
    for batch in last:
        if not write_committed(spark, f"{path.rstrip('/')}/{batch}"):
            raise RuntimeError(f"{batch} in {path} was not written to its end; let its stream finish it first")

    rows = bronze_scan(spark, path)
    with _one_task_per(spark, file_bytes):
        rows.write.mode("errorifexists").option("compression", LAYER_COMPRESSION).parquet(f"{target}/compacted")
    content = _content(rows)
    if _content(bronze_scan(spark, f"{target}/compacted")) != content:
        raise RuntimeError(f"{target} does not hold the rows of {path}; keep the old layer")
    result = Compaction(files_before, _files(spark, f"{target}/compacted").count(), content[0])
    for batch in last:
        spark.createDataFrame([], OBSERVATION_SCHEMA).write.mode("errorifexists").parquet(f"{target}/{batch}")
    logging.getLogger("skytrail").info("%s: %d files, now %d in %s", path, *result[:2], target)
    return result
