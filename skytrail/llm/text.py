"""Words of a text, shared by the operators that read whole documents."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Characters that separate words: space, tab, newline, vertical tab, form feed
# and carriage return. ``bytes.split()`` separates at exactly these.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def encoded(texts: pa.Array, rows: int = 512) -> Iterator[bytes]:
    """UTF-8 of each text, NULL as empty; a few rows at a time become Python objects."""
    data = texts.cast(pa.large_binary())
    for start in range(0, len(data), rows):
        for value in data.slice(start, rows).to_pylist():
            yield value or b""


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have."""
    return f"__{stem}_{uuid.uuid4().hex[:8]}"


def word_table(kept: str) -> bytes:
    """Table for ``bytes.translate`` after which ``split`` gives a text's words.

    Words consist of the ASCII characters ``kept`` and of all others beyond ASCII;
    only A-Z are lower-cased. The translated text is as long as the original.
    """
    kept_bytes = kept.encode()
    return bytes(b if b > 127 or b in kept_bytes else 32 for b in range(256)).lower()
