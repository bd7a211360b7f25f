"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.workspace import fresh_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches.

    ``links`` has two columns of nodes, in any order and with repeats. Returns
    ``node`` and ``root``, without the roots themselves. Large and small stars
    alternate: every node's neighbours, then its smaller neighbours, are linked
    to the smallest of them, until nothing changes. Each round is written to the
    shared folder, so that a lost executor costs one round at most.
    """
    spark, folder, round_no = links.sparkSession, fresh_folder(links.sparkSession, "components"), 0
    a, b = (F.col(name) for name in links.columns)
    pairs = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    before = None
    while True:
        path = f"{folder}/round-{round_no}"
        pairs.distinct().write.parquet(path)
        pairs = spark.read.parquet(path)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs
        before, round_no = state, round_no + 1
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root > least")
        pairs = small.select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.withColumnRenamed("least", "root")
        )
