"""Exact pruning for top-k reports over Silver computed from Bronze.

A top-k over Silver built on the fly would otherwise shuffle and sort every
usable row just to keep a handful. When the report orders first by a column
whose value each key's survivor carries at its maximum (altitude: the
survivor has the key's greatest altitude; time: part of the key itself), the
survivors that can reach the top all have that column at or above the n-th
greatest per-key maximum. A lower bound of that threshold comes from the
highest few rows alone; rows below it never reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.schema import SILVER_KEY


def top_candidates(
    usable: DataFrame,
    n: int,
    by: str,
    keys: tuple[str, ...] | list[str] = SILVER_KEY,
    sample_rows: int | None = None,
) -> DataFrame:
    """Rows of ``usable`` that can be among the survivors of the ``n`` keys
    greatest by ``by``.

    Deduplicating the result gives exactly the Silver rows whose ``by`` is at
    or above a threshold, a superset of any top ``n`` that orders first by
    ``by`` descending. The threshold is the ``n``-th greatest per-key maximum
    of ``by`` among the ``sample_rows`` highest rows (a per-partition top-k,
    merged once, so the merge task receives ``sample_rows`` rows per input
    split); when those rows hold fewer than ``n`` keys, nothing is pruned. It
    is evaluated as a scalar subquery before the main scan.
    """
    m = sample_rows or 2 * n + 8
    value = F.col(by)
    highest = usable.where(value.isNotNull()).select(*keys, by).orderBy(value.desc()).limit(m)
    per_key = highest.groupBy(*keys).agg(F.max(by).alias("_v"))
    nth = per_key.orderBy(F.col("_v").desc()).limit(n).agg(
        F.when(F.count("_v") == n, F.min("_v")).alias("_threshold")
    )
    threshold = nth.scalar()
    return usable.where(threshold.isNull() | (value >= threshold))
