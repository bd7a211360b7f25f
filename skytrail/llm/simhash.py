"""Near-duplicate detection by SimHash and covering locality-sensitive hashing.

A text's 64-bit fingerprint has a bit set where most of its shingles' hashes have
it. Two texts are linked if their fingerprints differ in few bits. The bit masks
are not drawn at random: every bit has a code of radius + 1 binary digits, and a
mask takes the bits whose code has an odd overlap with the mask's own number. Up
to ``radius`` differing codes leave some number that overlaps none of them oddly,
so in that mask's table the two fingerprints are equal: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skytrail.llm.components import connected_components
from skytrail.llm.text import encoded, unused_name
from skytrail.workspace import fresh_folder

BITS = 64
HASH_SEED = 42


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def fingerprint(data: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text's shingles, A-Z in lower case; zero without words."""
    words = data.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (as a signed long) of every document."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([_signed(fingerprint(data, shingle)) for data in encoded(texts)], pa.int64())

    return docs.select(
        F.col(key).alias("key"), F.arrow_udf(hashed, "long")(F.col(text).cast("string")).alias("fingerprint")
    )


def covering_masks(radius: int) -> list[int]:
    """Masks of about half the bits each; any ``radius`` bits lie outside one of them."""
    n = 2 ** (radius + 1) - 1
    codes = [i % n + 1 for i in range(BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, n + 1)]


def _roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, one that stands for its component among these."""
    roots, left = np.empty(len(prints), np.int64), np.arange(len(prints))
    bits = prints.view(np.uint64)  # bits are counted as they stand only without a sign
    while len(left):
        root, reached, left = prints[left[0]], [left[0]], left[1:]
        while reached:
            at = reached.pop()
            roots[at] = root
            near = np.bitwise_count(bits[left] ^ bits[at]) <= radius
            reached.extend(left[near])
            left = left[~near]
    return roots


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket of sorted (table, bits, fingerprint) rows, as stars.

    Of a bucket with more than ``most`` fingerprints each is returned with NULL.
    """
    rest = [np.empty(0, np.int64)] * 3
    crowded = None

    def linked(columns: list[np.ndarray], last: bool) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        nonlocal crowded
        table, bits, prints = columns
        if not len(prints):
            return columns, [], []
        new = np.flatnonzero((table[1:] != table[:-1]) | (bits[1:] != bits[:-1])) + 1
        starts, ends = np.r_[0, new], np.r_[new, len(prints)]
        keep = [column[starts[-1] :] for column in columns]
        alone, links = [], []
        for s, e in zip(starts.tolist(), ends.tolist()):
            open_end = e == len(prints) and not last
            if e - s > most or crowded == (table[s], bits[s]):
                alone.append(prints[s:e])
                crowded = (table[s], bits[s]) if open_end else None
                keep = [column[e:] for column in columns] if open_end else keep
            elif e - s > 1 and not open_end:
                found = prints[s:e]
                roots = _roots(found, radius)
                links.append(np.stack([found, roots])[:, found != roots])
        return ([column[:0] for column in columns] if last else keep), links, alone

    def batch(links: list[np.ndarray], alone: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.concatenate([np.empty((2, 0), np.int64), *links], axis=1)
        single = np.concatenate([np.empty(0, np.int64), *alone])
        a = pa.array(np.concatenate([pairs[0], single]))
        b = pa.chunked_array([pa.array(pairs[1]), pa.nulls(len(single), pa.int64())]).combine_chunks()
        return pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    for rows in batches:
        rest = [np.concatenate([old, rows.column(i).to_numpy(zero_copy_only=False)]) for i, old in enumerate(rest)]
        rest, links, alone = linked(rest, last=False)
        yield batch(links, alone)
    _, links, alone = linked(rest, last=True)
    yield batch(links, alone)


def near_links(prints: DataFrame, radius: int, most_compared: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct fingerprints. The links of a bucket are
    stars, not all pairs, but connect the same fingerprints. Fingerprints in a
    bucket of more than ``most_compared`` are linked through the values half way
    between them instead: two fingerprints are within an even radius of each other
    exactly if some value is within half the radius of both.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    (name,) = prints.columns
    tables = [
        F.struct(F.lit(i).cast("long").alias("t"), F.col(name).bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for i, mask in enumerate(covering_masks(radius))
    ]
    rows = prints.select(F.explode(F.array(*tables)).alias("bucket"), F.col(name).alias("print"))
    rows = rows.select("bucket.t", "bucket.bits", "print").repartition("t", "bits").sortWithinPartitions("t", "bits")
    spark, path = prints.sparkSession, f"{fresh_folder(prints.sparkSession, 'near-links')}/links"
    rows.mapInArrow(lambda b: _bucket_links(b, radius, most_compared), "a long, b long").write.parquet(path)
    found = spark.read.parquet(path)
    links = found.where("b is not null")
    crowded = found.where("b is null").select("a").distinct()
    if crowded.isEmpty():
        return links
    flips = [_signed(sum(1 << i for i in c)) for n in range(radius // 2 + 1) for c in combinations(range(BITS), n)]
    between = F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("a").bitwiseXOR(flip))
    half_way = crowded.select("a", F.explode(between).alias("value"))
    stars = half_way.select("a", F.min("a").over(Window.partitionBy("value")).alias("b"))
    return links.unionByName(stars.where("a != b").distinct())


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is the smallest key among all documents that links reach,
    itself included; it is NULL only where all those keys are NULL. Texts without
    words, NULL ones too, have fingerprint zero. Repeated rows are returned as
    often as they occur. An empty table gives no rows.
    """
    spark, path = docs.sparkSession, f"{fresh_folder(docs.sparkSession, 'simhash')}/fingerprints"
    fingerprints(docs, shingle, key, text).write.parquet(path)
    hashed = spark.read.parquet(path)
    groups = hashed.groupBy("fingerprint").agg(F.min("key").alias("first"))
    roots = connected_components(near_links(groups.select("fingerprint"), radius))
    groups = groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(least, "root").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with its columns unchanged.

    The document with the smallest key stays, one without a key only where no
    other has one. Keys need not be unique: rows are told apart by their place.
    """
    path, row = f"{fresh_folder(docs.sparkSession, 'simhash')}/documents", unused_name(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col(row).alias("row"))
    found = near_duplicates(rows.select(place.alias("place"), F.col(text).alias("text")), shingle, radius, "place", "text")
    first = found.where("place.row = component_id.row").select(F.col("place.row").alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)
