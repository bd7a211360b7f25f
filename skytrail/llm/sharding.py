"""Contiguous shards of nearly equal bytes, from prefix sums over a global order.

Documents are ordered by the hash of their text, so that equal texts lie next
to each other. Byte totals of fixed ranges of that order give each cut's range;
a prefix sum inside that range alone gives the cut. Only range totals and one
cut per shard reach the driver, whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096
HASH_SPAN = 2**64 // RANGES
PARTS = 1_000_000


def _range_of(text_hash: Column) -> Column:
    return F.shiftright(text_hash, 52) + RANGES // 2


def _part_of(key: Column) -> Column:
    """Place of a document among its copies, evenly spread over [0, PARTS)."""
    return F.pmod(F.xxhash64(F.lit("copy"), key), F.lit(PARTS))


def byte_cuts(digests: DataFrame, shards: int, whole_group: float) -> list[tuple[int, int]]:
    """Where shards 1, 2, ... begin: a text hash, and a part of that text's copies.

    A group of equal texts stays whole at the nearer edge, unless it holds more
    than ``whole_group`` of a shard's share; then the cut goes through it.
    """
    groups = digests.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    by_range = digests.groupBy(_range_of(F.col("text_hash")).alias("r")).agg(F.sum("size").alias("bytes"))
    totals = sorted((row.r, row.bytes) for row in by_range.collect())  # at most RANGES rows
    ends = list(accumulate(b for _, b in totals))
    if not ends:
        return []
    share = ends[-1] / shards
    wanted = []
    for k in range(1, shards):
        i = bisect_left(ends, k * share)
        wanted.append((k, totals[i][0], k * share - (ends[i] - totals[i][1])))
    spark = digests.sparkSession
    targets = F.broadcast(spark.createDataFrame(wanted, "k int, r long, target double"))
    order = Window.partitionBy("r").orderBy("text_hash")
    placed = (
        groups.withColumn("r", _range_of(F.col("text_hash")))
        .where(F.col("r").isin(sorted({r for _, r, _ in wanted})))
        .withColumn("end", F.sum("bytes").over(order))
        .join(targets, "r")
        .where((F.col("end") >= F.col("target")) & (F.col("end") - F.col("bytes") < F.col("target")))
    )
    cuts = []
    for row in sorted(placed.collect(), key=lambda row: row.k):  # at most one row per cut
        before = (row.target - (row.end - row.bytes)) / row.bytes
        if row.bytes <= whole_group * share:
            before = round(before)
        cuts.append((row.text_hash, round(before * PARTS)))
    return cuts


def balanced_shards(
    docs: DataFrame,
    shards: int = 8,
    key: str = "doc_id",
    text: str = "text",
    whole_group: float = 0.05,
    buckets: int = 1024,
) -> DataFrame:
    """Shard and gapless position of every document, with shards near equal in bytes.

    Returns the key, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard`` and ``slot``. NULL texts count as empty, repeated rows each get a
    slot of their own, and an empty table gives no rows. ``buckets`` splits each
    shard for numbering; rows per bucket are what one task sorts.
    """
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    digests = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.xxhash64(data).alias("text_hash"),
    )
    text_hash, part = F.col("text_hash"), _part_of(F.col("key"))
    shard = F.lit(0)
    for cut_hash, cut_part in byte_cuts(digests, shards, whole_group):
        shard = shard + ((text_hash > cut_hash) | ((text_hash == cut_hash) & (part >= cut_part))).cast("int")
    placed = digests.select(
        "key", "size", "text_crc32", shard.alias("shard"), F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket")
    )
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "bucket").orderBy("key", "text_crc32", "size")
    return (
        placed.join(firsts, ["shard", "bucket"])
        .withColumn("slot", (F.col("first") + F.row_number().over(inside) - 1).cast("long"))
        .select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
    )
