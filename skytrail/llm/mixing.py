"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is dealt out in blocks of equally many words. Each block goes to the
source with the highest quotient target / (2 * blocks so far + 1), and a
source's blocks go to its shards in the same way. Every shard then takes its
quota of words from its own documents in a seeded order, starting again from the
first when a source is repeated. Quotas seldom end between two documents. Of those
that they would cut, a source takes as many whole ones as its quotas have words for,
so at most one document of a source is cut.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrail.llm.text import WORD_PATTERN, encoded, unused_name

# Each source is dealt to so many shards that one holds a few hundred documents
# at most, and to no more than fit in memory as one row each.
SHARD_ROWS, MOST_SHARDS = 500, 4096


def capped_targets(sizes: np.ndarray, weights: np.ndarray, repeats: float) -> np.ndarray:
    """Shares of the total size by weight, none above ``repeats`` times its size.

    What a full source can't take is shared among the others by weight. Sources
    fill up in the order of size per weight, so one pass in that order suffices.
    """
    targets, caps = np.zeros(len(sizes)), repeats * sizes.astype(float)
    left, weight_left = float(sizes.sum()), float(weights.sum())
    for i in np.argsort(caps / weights, kind="stable"):
        targets[i] = min(caps[i], left * weights[i] / weight_left)
        left, weight_left = left - targets[i], weight_left - weights[i]
    return targets


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats by highest Sainte-Lague quotients, at most ``most`` each; ties go to the first.

    All quotients above a common bar win at once. The bar is found by halving,
    and the last few seats are dealt one by one.
    """

    def above(bar: float) -> np.ndarray:
        return np.minimum(np.floor((votes / bar + 1) / 2), most).astype(np.int64)

    votes = np.asarray(votes, float)
    seats = int(min(seats, most[votes > 0].sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    low, high = votes.sum() / (4.0 * seats * len(votes) + 4), 2 * votes.max()
    while above(low).sum() < seats:
        low /= 2
    for _ in range(100):
        bar = (low + high) / 2
        low, high = (bar, high) if above(bar).sum() > seats else (low, bar)
    won = above(high * (1 + 1e-12))
    quotients = [(-v / (2 * s + 1), i) for i, (v, s) in enumerate(zip(votes, won)) if s < most[i] and v > 0]
    heapq.heapify(quotients)
    for _ in range(seats - int(won.sum())):
        _, i = heapq.heappop(quotients)
        won[i] += 1
        if won[i] < most[i]:
            heapq.heappush(quotients, (-votes[i] / (2 * won[i] + 1), i))
    return won


def _taken(docs: DataFrame, options: dict) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with the mix's columns added under names that ``docs`` does not use, and those names."""
    o = {"key": "doc_id", "source": "source", "text": "text", "weights": (1, 2, 3), "repeats": 3}
    o |= {"block_words": 16, "shards": None, "seed": 42} | options
    shards = o["shards"] or min(MOST_SHARDS, docs.count() // SHARD_ROWS + 1)
    repeats, block_words = o["repeats"], o["block_words"]
    stems = ("size", "source_size", "target", "taken", "source", "shard", "order", "end", "words", "quota", "s", "h", "cut_s", "cut_h", "part")
    names = {stem: unused_name(docs, stem) for stem in stems}
    c = {stem: F.col(name) for stem, name in names.items()}
    sized = docs.withColumns(
        {
            names["source"]: F.col(o["source"]).cast("string"),
            names["size"]: F.coalesce(F.regexp_count(F.col(o["text"]), F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
            names["shard"]: F.pmod(F.xxhash64(F.lit(o["seed"]), F.col(o["key"])), F.lit(shards)).cast("long"),
            names["order"]: F.xxhash64(F.col(o["key"]), F.lit(o["seed"])),
        }
    )
    cells = sized.groupBy(c["source"].alias("source"), c["shard"].alias("shard")).agg(F.sum(c["size"]).alias("words"))
    totals = [(r.source, r.words) for r in cells.groupBy("source").agg(F.sum("words").alias("words")).collect()]
    totals.sort(key=lambda pair: (pair[0] is None, pair[0] or ""))
    sizes = np.array([words for _, words in totals], np.int64)
    targets = capped_targets(sizes, np.resize(np.array(o["weights"], float), len(totals)), repeats)
    blocks = apportion(targets, round(sizes.sum() / block_words), np.ceil(repeats * sizes / block_words))
    plan = {name: row for (name, _), row in zip(totals, zip(sizes.tolist(), targets.tolist(), blocks.tolist()))}

    def quotas(cells: pd.DataFrame) -> pd.DataFrame:
        """Words that each shard of one source takes."""
        cells = cells.sort_values("shard", ignore_index=True)
        name = cells["source"].iloc[0]
        size, target, seats = plan[name if isinstance(name, str) else None]
        words = cells["words"].to_numpy()
        won = apportion(words, seats, np.ceil(repeats * words / block_words))
        return cells.assign(source_size=size, target=target, quota=np.minimum(won * block_words, repeats * words))

    dealt = cells.groupBy("source").applyInPandas(
        quotas, "source string, shard long, words long, source_size long, target double, quota long"
    )
    dealt = dealt.withColumnsRenamed(
        {"source": names["s"], "shard": names["h"]}
        | {stem: names[stem] for stem in ("words", "source_size", "target", "quota")}
    )
    so_far = Window.partitionBy(c["source"], c["shard"]).orderBy(c["order"], o["key"], c["size"])
    rest = F.when(c["words"] > 0, c["quota"] % c["words"]).otherwise(0)
    last_pass = F.least(c["size"], F.greatest(F.lit(0), rest - (c["end"] - c["size"])))
    passes = F.when(c["words"] > 0, F.floor(c["quota"] / c["words"])).otherwise(0)
    with_ends = sized.withColumn(
        names["end"], F.sum(c["size"]).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # At most MOST_SHARDS rows per source.
    joined = with_ends.join(F.broadcast(dealt), c["source"].eqNullSafe(c["s"]) & (c["shard"] == c["h"]))
    is_cut = (last_pass > 0) & (last_pass < c["size"])
    # At most one row for each shard: the words of these parts are dealt anew.
    cut = joined.where(is_cut).select(
        c["source"].alias(names["cut_s"]), c["shard"].alias(names["cut_h"]), c["size"].alias("size"), last_pass.alias("part")
    )
    all_cut = Window.partitionBy(c["cut_s"])
    before = F.sum("size").over(all_cut.orderBy(c["cut_h"]).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    part = F.greatest(F.lit(0), F.least("size", F.sum("part").over(all_cut) - before))
    cut = cut.select(c["cut_s"], c["cut_h"], part.alias(names["part"]))
    settled = joined.join(F.broadcast(cut), c["source"].eqNullSafe(c["cut_s"]) & (c["shard"] == c["cut_h"]), "left")
    last = F.when(is_cut, c["part"]).otherwise(last_pass)
    return settled.withColumn(names["taken"], (passes * c["size"] + last).cast("long")), names


def mix_plan(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Options: ``key``, ``source`` and ``text`` name columns; ``weights`` go to the
    sources in code-point order, NULL last, in turn; no source is repeated more
    than ``repeats`` times; ``block_words`` is the size of a block, ``shards``
    the number of parts that each source is dealt to, and ``seed`` fixes the
    choice of documents.

    Returns the key, ``size`` (words), ``source_size``, ``target`` (its source's)
    and ``taken``. A source's taken words differ from its target by about a block.
    A NULL text has no words and gives none. Repeated rows count as separate
    documents. An empty table gives no rows.

    One row per source reaches the driver: sources are a configured list, not
    data. However large a source is, no task holds more than one of its shards.
    """
    taken, names = _taken(docs, options)
    return taken.select(
        options.get("key", "doc_id"), *(F.col(names[x]).alias(x) for x in ("size", "source_size", "target", "taken"))
    )


def first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """Each text up to the end of its n-th word."""
    cut = []
    for data, n in zip(encoded(texts), counts.to_pylist()):
        rest = data.split(None, n)[n:]
        cut.append(data[: len(data) - len(rest[0])].rstrip() if rest else data)
    return pa.array(cut, pa.binary()).cast(pa.string())


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document as often as taken.

    The last copy ends after the last taken word. Documents of which nothing is
    taken are absent. Options are those of ``mix_plan``.
    """
    taken, names = _taken(docs, options)
    text, copy = options.get("text", "text"), unused_name(docs, "copy")
    size, words = F.col(names["size"]), F.col(names["taken"])
    copies = taken.where(words > 0).withColumn(copy, F.explode(F.sequence(F.lit(0), F.floor((words - 1) / size).cast("int"))))
    left = words - F.col(copy) * size
    # Only texts to cut go through Python.
    part = F.arrow_udf(first_words, "string")(F.when(left < size, F.col(text)), left)
    return copies.withColumn(text, F.when(left < size, part).otherwise(F.col(text))).select(*docs.columns)
