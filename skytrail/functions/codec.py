"""Message payload codec and time stamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail.schema import MESSAGE_FIELDS, MESSAGE_SCHEMA


def decode_payload(col: Column | str = "value") -> Column:
    """Message bytes to text (UTF-8)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.StringType())


# A JSON string, and an array or object without another inside. Possessive, so that
# long texts need no deep recursion.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INNERMOST = rf"(?s)({_STRING})|[{{\[](?:[^{{}}\[\]\"]++|{_STRING})*+[}}\]]"


def json_value(payload: Column, name: str) -> Column:
    """Text of a field's own value in a JSON object as it is written there; NULL or empty if not found.

    Nested arrays and objects are emptied from the inside out first, so that a
    field of the same name in one of them is never taken. This takes several passes
    over the text: meant for the few messages that need a second look.
    """
    body = F.regexp_extract(payload, r"(?s)^\s*+\{(.*)\}\s*+$", 1)
    depth = F.length(F.regexp_replace(body, r"[^{\[]+", ""))
    flat = F.aggregate(F.sequence(F.lit(0), depth), body, lambda text, _: F.regexp_replace(text, _INNERMOST, "$1"))
    return F.regexp_extract(flat, rf'(?s)(?:^|,)\s*+"{name}"\s*+:\s*+({_STRING}|[^,\s]++)', 1)


def parse_json(col: Column | str, schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    """Parse one JSON object per value against a fixed schema, permissively.

    A field of the wrong type (text or a quoted number in a double, a fraction
    in a long) is NULL and the other fields survive; integers widen to
    doubles; bare or quoted NaN and Infinity keep their value; unknown fields
    are ignored. Broken JSON, a non-object, an empty or a NULL value give a
    struct of NULLs. Never fails on bad input.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.from_json(c, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    if not any(isinstance(field.dataType, T.DoubleType) for field in schema):
        return parsed
    # Spark also reads the quoted words "INF", "+INF" and "-INF" as infinities.
    fields = []
    for field in schema:
        value = parsed.getField(field.name)
        if isinstance(field.dataType, T.DoubleType):
            value = F.when(~json_value(c, field.name).rlike(r'^"[+-]?INF"$'), value)
        fields.append(value.alias(field.name))
    return F.when(c.contains('INF"'), F.struct(*fields)).otherwise(parsed)


def encode_json(columns: dict[str, Column] | None = None) -> Column:
    """One observation as UTF-8 JSON bytes, every field written, NULL as null.

    ``columns`` maps message field names to columns; by default the
    observation columns are taken by name under the producer's field names.
    """
    if columns is None:
        columns = {wire: F.col(name) for wire, name in MESSAGE_FIELDS}
    record = F.struct(*[c.alias(name) for name, c in columns.items()])
    return F.to_json(record, {"ignoreNullFields": "false"}).cast(T.BinaryType())


def stamp_time(captured_at: Column | str | None = None) -> Column:
    """Observation time in whole epoch seconds.

    The snapshot's own capture time when there is one, so that a replay of the
    same snapshots gives the same rows; otherwise the time of processing.
    """
    now = F.unix_seconds(F.current_timestamp())
    if captured_at is None:
        return now
    c = F.col(captured_at) if isinstance(captured_at, str) else captured_at
    return F.coalesce(c.cast(T.LongType()), now)
