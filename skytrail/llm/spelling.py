"""Grouping spelling variants of the words of a corpus.

Two words are near if one letter inserted, deleted or replaced makes them equal.
Then the multisets of their letters, as sets of (letter, occurrence), differ in at
most two elements. The elements are dealt to ``PARTS`` parts, of which at least
``PARTS - 2`` hold the same in both words, so near words share the signature of some
choice of that many parts. One edit also leaves the first or the last half of the
shorter word alone; signatures carry one of the two, which keeps anagrams apart.
Words are joined on equal signatures and then compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.llm.text import encoded
from skytrail.workspace import fresh_folder

LETTERS = "a-zÀ-ÿ"
PARTS, EDITED = 4, 2
COUNTED_AT_ONCE = 500_000


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """``word`` and its occurrences ``n``: runs of at least ``shortest`` letters, only A-Z lower-cased."""
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for data in encoded(batch.column(0)):
                counts.update(run.findall(data.lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    texts = docs.select(F.col(text).cast("string"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread hashes of whole numbers."""
    values = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all words, and the place in ``words`` of the one each belongs to."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    begins = ends - lengths
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - begins[word]

    def sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        total = np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]
        return total[last] - total[first]

    # Letters of each word in order; equal ones are numbered.
    order = np.lexsort((letters, word))
    sorted_letters = letters[order]
    new = np.r_[True, (np.diff(sorted_letters) != 0) | (np.diff(word) != 0)]
    occurrence = np.arange(len(letters)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    element, part = _mixed(sorted_letters << 32 | occurrence), (sorted_letters + occurrence) % PARTS
    by_part = [sums(np.where(part == i, element, np.uint64(0)), begins, ends) for i in range(PARTS)]

    # The shorter word of a pair is as long as this one, or one letter shorter.
    even = np.flatnonzero(lengths % 2 == 0)
    of = np.r_[np.arange(len(words)), even]
    half = np.r_[lengths // 2, lengths[even] // 2 - 1]
    from_start = sums(_mixed(letters << 32 | place), begins[of], begins[of] + half)
    from_end = sums(_mixed(letters << 32 | (lengths[word] - place)), ends[of] - half, ends[of])
    halves = [_mixed(end * np.uint64(2) + np.uint64(i)) + half.astype(np.uint64) for i, end in enumerate((from_start, from_end))]

    found = []
    for chosen in combinations(range(PARTS), PARTS - EDITED):
        kept = np.zeros(len(words), np.uint64)
        for i in chosen:
            kept = _mixed(kept + by_part[i] + np.uint64(i))
        found += [_mixed(kept[of] ^ end) for end in halves]
    return np.concatenate(found).view(np.int64), np.tile(of, len(found))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word`` and ``other`` one edit apart, each in both directions, with the counts ``n`` and ``other_n``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys, of = signatures(batch.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(keys), *(batch.column(c).take(pa.array(of)) for c in ("word", "n"))], ["signature", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "signature long, word string, n long")
    other = signed.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = signed.join(other, "signature").where((F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    return pairs.unionByName(pairs.selectExpr("other as word", "other_n as n", "word as other", "n as other_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its forms lead to, from ``word`` and ``form``.

    Every round doubles the forms followed. Forms must not lead in a circle.
    """
    spark, folder, rounds = forms.sparkSession, fresh_folder(forms.sparkSession, "forms"), 0
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        links.write.parquet(f"{folder}/round-{rounds}")
        links, rounds = spark.read.parquet(f"{folder}/round-{rounds}"), rounds + 1
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least_n: int = 2, times: int = 10) -> DataFrame:
    """Words of the corpus with the more usual form that each is likely to be a variant of.

    Returns each ``word`` of at least ``shortest`` letters and ``least_n`` occurrences
    ``n``, with ``n_near``, the number of such words one edit apart. ``form`` is the most
    frequent of these (the first in code-point order among equals) if it occurs at
    least ``times`` times as often, with ``form_n`` occurrences, else NULL. ``root`` is
    where forms of forms lead in the end, the word itself if it has none.

    ``shortest`` is 2 at least, and ``times`` more than 1. NULL and empty texts hold no
    words; repeated rows count again; an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "spelling")
    word_counts(docs, text, shortest).where(F.col("n") >= least_n).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near").select("word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))
    usual = F.col("form_n") >= F.col("n") * times
    near = near.select("word", "n_near", *(F.when(usual, F.col(c)).alias(c) for c in ("form", "form_n")))
    roots = last_forms(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
