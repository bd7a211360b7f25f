"""Finding passages of benchmark items in a corpus.

The normalised windows of all items are the patterns of one Aho-Corasick
automaton, which reads each normalised text once. What it finds is mapped back to
the original text. Automata are bounded in size: a benchmark too large for one is
searched for in blocks, each with its own pass over the texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.llm.text import encoded, word_table
from skytrail.workspace import fresh_folder

WORD_TABLE = word_table(string.ascii_letters + string.digits)
PATTERN_BYTES = 4_000_000  # of one automaton, about 50 bytes of memory each at most
PASSAGES = "array<struct<first_word: long, last_word: long, begin: long, end: long>>"
PASSAGE_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "last_word", "begin", "end")]))


def normalised(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def automata(items: DataFrame, window: int, pattern_bytes: int) -> Iterator[ahocorasick.Automaton]:
    """Automata over the windows of all items; each pattern has its number of words and the items that hold it."""

    def built() -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for pattern, (words, holders) in patterns.items():
            automaton.add_word(pattern, (words, tuple(holders)))
        automaton.make_automaton()
        return automaton

    patterns: dict[str, tuple[int, set[str]]] = {}
    size = 0
    for item, text in items.toLocalIterator():
        words = (text or "").encode().translate(WORD_TABLE).split()
        for start in range(max(1, len(words) - window + 1) if words else 0):
            part = words[start : start + window]
            _, holders = patterns.setdefault(normalised(part), (len(part), set()))
            size += sum(map(len, part)) + len(part) if not holders else 0
            holders.add(item)
        if size > pattern_bytes:
            yield built()
            patterns, size = {}, 0
    if patterns:
        yield built()


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words without overlaps; neighbours become one."""
    result: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if result and first <= result[-1][1] + 1:
            result[-1] = (result[-1][0], max(last, result[-1][1]))
        else:
            result.append((first, last))
    return result


def located(data: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Ranges of words with the characters of the original text that they cover."""
    inside = np.frombuffer(data.translate(WORD_TABLE), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))  # where each word begins and ends
    before = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]  # characters before each byte
    return [(first, last, int(before[edges[2 * first]]), int(before[edges[2 * last + 1]])) for first, last in ranges]


def _search(texts: DataFrame, automaton: ahocorasick.Automaton) -> DataFrame:
    """Add what the automaton finds to ``items`` and ``passages``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                rows = []
                for data, items, passages in zip(encoded(part.column("text")), *(part.column(c).to_pylist() for c in ("items", "passages"))):
                    words = data.translate(WORD_TABLE).split()
                    found = list(automaton.iter(normalised(words)))
                    if found:
                        ends = np.cumsum([len(word) + 1 for word in words])  # of each word's closing space
                        last_words = np.searchsorted(ends, [end for end, _ in found]).tolist()
                        ranges = [(last - n + 1, last) for last, (_, (n, _)) in zip(last_words, found)]
                        ranges += [(passage["first_word"], passage["last_word"]) for passage in passages]
                        passages = [dict(zip(("first_word", "last_word", "begin", "end"), p)) for p in located(data, merged(ranges))]
                        items = set(items).union(*(holders for _, (_, holders) in found))
                    rows.append((len(words), list(items), passages))
                n_words, items, passages = zip(*rows)
                columns = [part.column("key"), part.column("text"), pa.array(n_words, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(passages, PASSAGE_TYPE)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "text", "n_words", "items", "passages"])

    kind = texts.schema["key"].dataType.simpleString()
    return texts.select("key", "text", "items", "passages").mapInArrow(
        search, f"key {kind}, text string, n_words long, items array<string>, passages {PASSAGES}"
    )


def benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    pattern_bytes: int = PATTERN_BYTES,
) -> DataFrame:
    """What each document shares with the benchmark ``items``.

    A document and an item share a passage where ``window`` successive words of the
    item occur in the document; an item of fewer words must occur whole. Words are
    letters, digits and everything beyond ASCII, without regard to the case of A-Z.

    Returns the key, ``n_words``, ``n_hit`` (words in shared passages), ``items`` (the
    ids as text, in order) and ``passages``: first and last word of each, counted
    from 0, and its characters from ``begin`` up to ``end`` in the original text.
    NULL and empty texts have no words, and items without any are not searched for.
    An item without an id marks words but is not listed. Items that share an id count
    as one; repeated documents are returned as often as they occur.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "decontamination")
    found = docs.select(
        F.col(key).alias("key"),
        F.col(text).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast(PASSAGES).alias("passages"),
    )
    wanted = items.select(F.col(item).cast("string"), F.col(item_text).cast("string"))
    blocks = 0
    for automaton in automata(wanted, window, pattern_bytes):
        if blocks:
            found.write.parquet(f"{folder}/block-{blocks}")
            found = spark.read.parquet(f"{folder}/block-{blocks}")
        found, blocks = _search(found, automaton), blocks + 1
    if not blocks:
        nothing = ahocorasick.Automaton()
        nothing.add_word("\n", (0, ()))  # no normalised text holds it
        nothing.make_automaton()
        found = _search(found, nothing)
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last_word"] - p["first_word"] + 1)
    return found.select(
        F.col("key").alias(key), "n_words", hit.alias("n_hit"), F.array_sort(F.array_compact("items")).alias("items"), "passages"
    )
