"""How far the sources of a language diverge in their vocabulary.

Identical texts are collapsed first: each different text of a language is split
into terms once, and counts as often as its sources hold it. Only terms that a
source holds are looked at for a pair of sources. The many terms that one or both
lack have the same share there, so they are counted, not visited.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail.llm.text import encoded, word_table
from skytrail.workspace import fresh_folder

TERM_TABLE = word_table(string.ascii_letters)
COUNTED_AT_ONCE = 500_000
SCALE = 10**9  # shares are whole numbers out of this


def collapsed_texts(rows: DataFrame) -> DataFrame:
    """Each different ``text`` of a ``lang`` once, with ``copies``: its sources and how often each holds it."""
    rows = rows.withColumn("digest", F.sha2("text", 256))
    by_source = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("times"))
    copies = by_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "times")).alias("copies"))
    return rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text")).join(copies, ["lang", "digest"])


def term_counts(texts: DataFrame) -> DataFrame:
    """``documents`` that hold a ``term`` and its occurrences ``n``, by ``lang`` and ``source``."""
    names = ["lang", "source", "term", "documents", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (documents, n) in found.items():
                terms = [pa.array([value] * len(n), pa.string()) for value in (lang, source)]
                terms.append(pa.array(list(n), pa.binary()).cast(pa.string()))
                numbers = [pa.array(list(map(counter.get, n)), pa.int64()) for counter in (documents, n)]
                yield pa.RecordBatch.from_arrays(terms + numbers, names)
            found.clear()

        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                for lang, copies, data in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), encoded(part.column(2))):
                    terms = Counter(data.translate(TERM_TABLE).split())
                    for copy in copies:
                        times = copy["times"]
                        documents, n = found[lang, copy["source"]]
                        for term, occurrences in terms.items():
                            documents[term] += times
                            n[term] += occurrences * times
                if sum(len(n) for _, n in found.values()) > COUNTED_AT_ONCE:
                    yield from counted()
        yield from counted()

    schema = "lang string, source string, term string, documents long, n long"
    # Counted in the tasks already, so one shuffle by term serves all later grouping.
    counts = texts.select("lang", "copies", "text").mapInArrow(count, schema).repartition("lang", "term")
    return counts.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))


def _share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Share of a term with ``n`` of ``total`` occurrences, one added to each of the ``terms``."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    added = (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", added, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_values(kept: DataFrame, held: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of every ordered pair of sources ``a`` and ``b``: the distances summed over all terms of the language.

    Terms with equal counts in both sources have equal distances, so they are
    summed as one: ``weight`` terms occur ``na`` times in ``a`` and ``nb`` times in ``b``.
    """
    a = groups.select("lang", "terms", F.col("source").alias("a"), F.col("total").alias("total_a"))
    b = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = a.join(b, "lang").where("a <> b")
    # At most one row per pair of sources leaves a term, as in the result itself.
    first = kept.select("lang", "holders", F.inline("holders").alias("a", "na"))
    both = first.select("lang", "a", "na", F.inline("holders").alias("b", "nb")).where("a < b")
    both = both.groupBy("lang", "a", "b", "na", "nb").agg(F.count("*").alias("w"))
    alone = held.groupBy("lang", F.col("source").alias("a"), "n").agg(F.count("*").alias("w"))
    alone = alone.join(pairs.select("lang", "a", "b"), ["lang", "a"])
    cell = "named_struct('a', {}, 'b', {}, 'na', {}, 'nb', {}, 'weight', {})".format
    turned = lambda a, b, na, nb, w: [cell(a, b, na, nb, w), cell(b, a, nb, na, w)]
    # A term of both sources is also counted as one that each holds alone; that is taken back here.
    in_both = turned("a", "b", "na", "nb", "w") + turned("a", "b", "na", "0L", "-w") + turned("a", "b", "0L", "nb", "-w") + turned("a", "b", "0L", "0L", "w")
    in_one = turned("a", "b", "n", "0L", "w") + turned("a", "b", "0L", "0L", "-w")
    cells = [(both, in_both), (alone, in_one), (pairs, [cell("a", "b", "0L", "0L", "terms")])]
    all_terms, *others = (rows.select("lang", F.inline(F.array(*map(F.expr, found)))) for rows, found in reversed(cells))
    for rows in others:
        all_terms = all_terms.unionByName(rows)
    distance = _distance(_share("na", "total_a", "terms"), _share("nb", "total_b", "terms"))
    value = F.sum((F.col("weight") * distance).cast("decimal(38,0)")).cast("long")
    return all_terms.join(pairs, ["lang", "a", "b"]).groupBy("lang", "a", "b").agg(value.alias("value"))


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_documents: int = 3,
    top_terms: int = 200,
) -> DataFrame:
    """Every source against the others of its language, and the terms that set it apart.

    Rows of part ``pair`` have another source as ``item``, those of part ``term`` a
    term more frequent in the source than in its language, at most ``top_terms``
    each. ``value`` is the squared difference of the two shares over the second
    one, for pairs summed over all terms that ``least_documents`` documents of the
    language hold; ``rank`` runs from 1 by falling value, then by item. All
    arithmetic is in whole numbers.

    NULL texts, languages and sources count as empty ones. Repeated rows are
    documents of their own. A source alone in its language has no pairs, and an
    empty table gives no rows.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "divergence")
    named = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source")))
    rows = docs.select(*named)
    counts = term_counts(collapsed_texts(rows))
    # A term's holders are at most the sources of its language.
    kept = counts.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("holders")
    )
    kept.where(F.col("documents") >= least_documents).drop("documents").write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")
    held = kept.select("lang", "term", "lang_n", F.inline("holders").alias("source", "n"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups.na.fill(0).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    pairs = _pair_values(kept, held, groups).select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")
    shares = held.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"),
    )
    terms = shares.where("p > q").select("lang", "source", "part", "item", _distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
