"""Packing tokenized documents into fixed-length sequences.

Documents longer than a sequence fill whole sequences first. The rest is packed
first-fit decreasing, in groups of documents drawn at random so that groups are
alike and of bounded size. A tournament tree over the room left in each sequence
finds the first one that fits in logarithmic time.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE splits a text into words, and the string that ends a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LOOSE_SPACE = re.compile(r" (?!\S)")
# Documents per group on average: enough for a close fit, few enough for one task.
GROUP_ROWS = 8192


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, in the given order; each takes the first bin with room.

    ``room[i]`` is the most room in any bin below node i, so a descent from the
    root that turns left whenever it can ends at the first bin that fits.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < length
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


class WordEncoder:
    """Byte-level BPE ids of whole texts, from a file of merge ranks.

    Words are encoded once and looked up after that. A text is cut before each
    space that a word follows, where no token reaches across; texts with other
    white space after a space, or with a special string, are encoded whole.
    """

    def __init__(self, path: str, most_known: int = 400_000) -> None:
        import tiktoken

        with open(path, "rb") as file:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.library = tiktoken.Encoding(
            "packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self.known: dict[str, bytes] = {}
        self.most_known = most_known

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if LOOSE_SPACE.search(text) or END_OF_TEXT in text:
            return np.array(self.library.encode(text, allowed_special="all"), "<u4").tobytes()
        first, *words = text.split(" ")
        known, parts = self.known, [array("I", self.library.encode_ordinary(first)).tobytes()]
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = array("I", self.library.encode_ordinary(" " + word)).tobytes()
                if len(known) < self.most_known:
                    known[word] = ids
            parts.append(ids)
        return b"".join(parts)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker and rank file."""
    return WordEncoder(path)


def _packed(pieces: pa.Table, capacity: int) -> pa.Table:
    """One group's pieces with their sequence and offset: longest first."""
    lengths = pieces["length"].to_numpy()
    order = np.lexsort((pieces["start"].to_numpy(), pieces["ids_crc32"].to_numpy(), -lengths))
    placed = np.empty((2, len(order)), np.int64)
    placed[:, order] = first_fit(lengths[order].tolist(), capacity)
    group = pieces["group"][0].as_py()
    # The pieces stay as they lie: their ids are not copied.
    return (
        pieces.drop_columns("group")
        .append_column("sequence_id", pa.array(placed[0] + (group << 32)))
        .append_column("offset", pa.array(placed[1]))
    )


def pack_documents(
    docs: DataFrame,
    ranks: str,
    capacity: int = 2048,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
    group_rows: int = GROUP_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``capacity`` tokens.

    A document is its text's ids, then ``end_id``; it is cut every ``capacity``
    tokens. Returns per piece the key, ``start`` in the document, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, and ``offset`` there; with
    ``with_ids`` also ``ids``. Pieces in a sequence follow each other without
    gaps. A task holds a group of about ``group_rows`` documents at once; fewer need
    less memory, which counts with ids, and leave a little more padding. ``ranks`` is a file of byte-level merge ranks that every worker can read.

    A NULL or empty text gives one piece with the end id alone. Repeated rows are
    packed as often as they occur. An empty table gives no rows.
    """
    fields = [("key", docs.schema[key].dataType.simpleString()), ("start", "long"), ("length", "long")]
    fields += [("ids_crc32", "long"), ("doc_tokens", "long")] + [("ids", "array<int>")] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 1024):
                rows, place = [], []
                for i, value in enumerate(batch.column(1).slice(first, 1024).to_pylist()):
                    data = encoder(ranks).ids(value or "") + end
                    for start in range(0, len(data), 4 * capacity):
                        part = data[start : start + 4 * capacity]
                        place.append(first + i)
                        row = (start // 4, len(part) // 4, crc32(part), len(data) // 4)
                        rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
                columns = [batch.column(0).take(pa.array(place)), *map(pa.array, list(zip(*rows))[:4])]
                if with_ids:
                    columns.append(pa.array([row[4] for row in rows], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])

    groups = docs.count() // group_rows + 1
    schema = ", ".join(f"{name} {kind}" for name, kind in fields)
    pieces = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(cut, schema)
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "key", "doc_tokens"), F.lit(groups)))
    packed = grouped.groupBy("group").applyInArrow(
        lambda pieces: _packed(pieces, capacity), f"{schema}, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("key", key)
