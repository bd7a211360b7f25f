"""Rule-based quality filter that applies cheap, selective rules first.

Each document runs through a cascade of rules and leaves it at the first one it
fails. The order comes from a sample: a rule's rejections per second of work
decide how early it runs. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrail.llm.text import encoded, unused_name

SYMBOLS = b"#*$%&|<>"
WINDOW = 5


class Measured:
    """Measures of one text, each taken at most once and only when asked for."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any five-word window that the text holds twice or more."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:], w[3:], w[4:]))
        if len(set(windows)) == len(windows):
            return 0
        found, covered, end = Counter(windows), 0, 0
        for start, window in enumerate(windows):
            if found[window] > 1:
                covered += start + WINDOW - max(start, end)
                end = start + WINDOW
        return covered

    @cached_property
    def upper_share(self) -> float:
        """Share of upper-case letters among the letters that have a case."""
        text = self.data.decode()
        lower, upper = text.lower(), text.upper()
        if len(lower) == len(text) == len(upper):
            n_upper = sum(map(str.__ne__, text, lower))
            n_lower = sum(map(str.__ne__, text, upper))
        else:
            n_upper, n_lower = sum(map(str.isupper, text)), sum(map(str.islower, text))
        return n_upper / max(1, n_upper + n_lower)


# A rule is true for a document to reject.
RULES: dict[str, Callable[[Measured], bool]] = {
    "few_words": lambda d: d.n_words < 10,
    "repeated_windows": lambda d: 100 * d.n_repeat_words > 20 * d.n_words,
    "symbols": lambda d: 4 * d.n_symbols > d.n_words,
    "shouting": lambda d: d.upper_share > 0.5,
    "duplicate_lines": lambda d: 2 * d.n_dup_lines > len(d.lines),
    "word_length": lambda d: not 2 * d.n_words <= d.word_chars <= 20 * d.n_words,
}
BASE_RULES = ("few_words", "repeated_windows")


def cascade_order(docs: DataFrame, text: str = "text", sample_rows: int = 1000) -> list[str]:
    """Names of the rules, most rejections per second first.

    Costs and rejections come from about ``sample_rows`` documents, drawn and
    measured where they lie; only sums return. Ties keep the order of ``RULES``.
    """

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost, rejected = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
        for batch in batches:
            for data in encoded(batch.column(0)):
                for name, rule in RULES.items():
                    began = time.perf_counter()
                    rejected[name] += rule(Measured(data))
                    cost[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict(
            {"rule": list(RULES), "cost": list(cost.values()), "rejected": list(rejected.values())}
        )

    share = sample_rows / max(1, docs.count())
    sample = docs.select(F.col(text).cast("string")).where(F.rand(seed=42) < share)
    sums = (
        sample.mapInArrow(timed, "rule string, cost double, rejected long")
        .groupBy("rule")
        .agg(F.sum("cost").alias("cost"), F.sum("rejected").alias("rejected"))
        .collect()
    )
    worth = {r.rule: r.rejected / max(r.cost, 1e-9) for r in sums}
    return sorted(RULES, key=lambda name: -worth.get(name, 0.0))


def passes(document: Measured, order: list[str]) -> bool:
    """Whether no rule rejects the document; stops at the first that does."""
    return not any(RULES[name](document) for name in order)


def verdicts(text: Column, order: list[str], measures: bool = False) -> Column:
    """Struct of ``kept`` and, if asked for, the measures of the base rules."""
    measured = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"

    @F.arrow_udf(f"struct<{measured}, kept boolean>" if measures else "struct<kept boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for data in encoded(texts):
            d = Measured(data)
            row = {"kept": passes(d, order)}
            if measures:
                row |= {
                    "n_words": d.n_words,
                    "word_chars": d.word_chars,
                    "n_symbols": d.n_symbols,
                    "n_dup_lines": d.n_dup_lines,
                    "n_repeat_words": d.n_repeat_words,
                    "base_failed": any(RULES[name](d) for name in BASE_RULES),
                }
            rows.append(row)
        fields = [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        fields = [*fields, ("base_failed", pa.bool_())] if measures else []
        return pa.array(rows, pa.struct([*fields, ("kept", pa.bool_())]))

    return judge.asNondeterministic()(text.cast("string"))  # evaluated once, even under a filter


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document: one row each, repeated rows too.

    A NULL text counts as empty and is rejected for having few words; a NULL
    key stays NULL. An empty table gives no rows.
    """
    judged = docs.select(F.col(key), verdicts(F.col(text), cascade_order(docs, text), measures=True).alias("verdict"))
    return judged.select(key, "verdict.*")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns unchanged."""
    verdict = unused_name(docs, "verdict")
    judged = docs.withColumn(verdict, verdicts(F.col(text), cascade_order(docs, text)))
    return judged.where(F.col(f"{verdict}.kept")).drop(verdict)
