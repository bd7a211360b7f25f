"""Exact search for the largest inner products with M-trees.

Adding one coordinate gives all vectors the same length; then the largest inner
product belongs to the nearest vector, and the triangle inequality can rule out
whole nodes. A tree's pages hold entries with their distance to the page's pivot
and, above the leaves, a covering radius. The search opens the page with the
least possible distance first, and stops when none can hold a better vector.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail.workspace import fresh_folder

PAGE = 64
TREE_ROWS = 8192
QUERY_ROWS = 4096


@dataclass
class Page:
    """Entries of a node: vectors or, with ``children``, the pivots of further pages."""

    rows: np.ndarray
    to_pivot: np.ndarray
    radii: np.ndarray | None = None
    children: list[Page] | None = None


def build(vectors: np.ndarray, rows: np.ndarray, pivot: int, rng: np.random.Generator) -> Page:
    """Pages over ``rows``: up to ``PAGE`` pivots are drawn, and each row goes to the nearest."""
    to_pivot = np.sqrt(((vectors[rows] - vectors[pivot]) ** 2).sum(1))
    if len(rows) <= PAGE:
        return Page(rows, to_pivot)
    pivots = rng.choice(rows, min(PAGE, -(-2 * len(rows) // PAGE)), replace=False)
    squares = (vectors**2).sum(1)
    nearest = (squares[pivots] - 2 * vectors[rows] @ vectors[pivots].T).argmin(1)
    groups = [(p, rows[nearest == i]) for i, p in enumerate(pivots)]
    groups = [(p, group) for p, group in groups if len(group)]
    if len(groups) == 1:  # equal vectors can't be told apart: pages in turn
        groups = [(pivot, part) for part in np.array_split(rows, -(-len(rows) // PAGE))]
    children = [build(vectors, group, p, rng) for p, group in groups]
    heads = np.array([p for p, _ in groups])
    radii = np.array([np.sqrt(((vectors[group] - vectors[p]) ** 2).sum(1)).max() for p, group in groups])
    return Page(heads, np.sqrt(((vectors[heads] - vectors[pivot]) ** 2).sum(1)), radii, children)


@dataclass
class Tree:
    """An M-tree over whole-number vectors, all lengthened to the same norm."""

    ids: np.ndarray
    vectors: np.ndarray
    longest: float

    def __post_init__(self) -> None:
        squares = (self.vectors**2).sum(1, keepdims=True)
        self.points = np.hstack([self.vectors, np.sqrt(np.maximum(0, self.longest - squares))])
        self.root = build(self.points, np.arange(len(self.ids)), 0, np.random.default_rng(42))

    def search(self, query: np.ndarray, own: int, best: list[tuple[int, int]], k: int) -> None:
        """Improve ``best``, a heap of (score, -id) with at most ``k`` entries.

        Distances are rounded, so bounds leave a margin; scores are exact.
        """
        point, norm = np.append(query, 0.0), float(query @ query) + self.longest
        margin = 1e-6 * (1 + norm**0.5)

        def reach() -> float:
            """Distance within which a vector could still enter the result."""
            return max(0.0, norm - 2 * best[0][0]) ** 0.5 + margin if len(best) == k else np.inf

        first = float(np.sqrt(((self.points[0] - point) ** 2).sum()))
        queue, tie = [(0.0, 0, first, self.root)], 0
        while queue:
            least, _, to_pivot, page = heapq.heappop(queue)
            limit = reach()
            if least > limit:
                return
            apart = np.abs(to_pivot - page.to_pivot)
            near = np.flatnonzero((apart if page.radii is None else apart - page.radii) <= limit)
            rows = page.rows[near]
            if page.children is None:
                scores = self.vectors[rows] @ query
                worst = best[0][0] if len(best) == k else -np.inf
                for i in np.flatnonzero(scores >= worst).tolist():
                    entry = (int(scores[i]), -int(self.ids[rows[i]]))
                    if entry[1] == -own:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
                continue
            distances = np.sqrt(((self.points[rows] - point) ** 2).sum(1))
            lower = np.maximum(0, distances - page.radii[near])
            for i in np.flatnonzero(lower <= limit).tolist():
                tie += 1
                heapq.heappush(queue, (float(lower[i]), tie, float(distances[i]), page.children[near[i]]))


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` of floor(scale * x); NULL, NaN and infinite components leave a row out."""
    x = F.col(vector).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~bad).select(
        F.col(key).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")
    )


def _unique(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """One vector of ``width`` components for each id, the ids spread over ``parts`` partitions."""
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    full = vectors.select("id", F.concat("vector", missing).alias("vector"))
    return full.repartition(parts, "id").groupBy("id").agg(F.max("vector").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def largest_products(
    rows: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner products for every query row, itself excepted.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product of floor(scale * x), exact up to 2**53. Ties go to the smaller id. Rows
    with a NULL key, or without a whole vector, take no part. Vectors shorter than
    the longest, empty ones too, count as ending in zeros. Of rows that share an id,
    the one with the largest vector, compared component by component, stands for all.

    The trees are built once and stored. Queries are sent out in blocks of about
    ``QUERY_ROWS``; each task carries a query's best results from tree to tree.
    """
    spark, folder = rows.sparkSession, fresh_folder(rows.sparkSession, "largest-products")
    whole = whole_vectors(rows, key, vector, scale)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    longest, width, n_rows = whole.agg(F.max(squares), F.max(F.size("vector")), F.count("*")).first()
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not n_rows:
        return nothing
    width = max(width, 1)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                tree = Tree(batch.column(0).to_numpy(), _matrix(batch.column(1)), longest)
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tree)], pa.binary())], ["tree"])

    # Uncompressed, so that Spark's limit on what a task reads also limits its memory.
    planted = _unique(whole, width, n_rows // TREE_ROWS + 1).mapInArrow(plant, "tree binary")
    planted.write.option("compression", "none").parquet(f"{folder}/trees")
    trees = spark.read.schema("tree binary").parquet(f"{folder}/trees")

    asking = whole_vectors(rows.where(is_query), key, vector, scale)
    n_queries = asking.count()
    if not n_queries:
        return nothing
    blocks = n_queries // QUERY_ROWS + 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    _unique(asking, width, blocks).select("*", block).write.partitionBy("block").parquet(f"{folder}/queries")
    queries = spark.read.schema("id long, vector array<double>, block long").parquet(f"{folder}/queries")
    for number in range(blocks):
        chosen = queries.where(F.col("block") == number).select("id", "vector").toArrow()
        if not len(chosen):
            continue
        asked, points = chosen["id"].to_pylist(), _matrix(chosen["vector"].combine_chunks())

        def search(batches: Iterator[pa.RecordBatch], asked=asked, points=points) -> Iterator[pa.RecordBatch]:
            best: list[list[tuple[int, int]]] = [[] for _ in asked]
            for batch in batches:
                for stored in batch.column(0):
                    tree = pickle.loads(stored.as_buffer())
                    for own, point, found in zip(asked, points, best):
                        tree.search(point, own, found, k)
            found = [(q, -i, score) for q, entries in zip(asked, best) for score, i in entries]
            columns = [pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        result = trees.mapInArrow(search, "query_id long, vec_id long, score long")
        result.write.parquet(f"{folder}/found/{number}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    stored = spark.read.schema("query_id long, vec_id long, score long").option("recursiveFileLookup", "true")
    found = stored.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
