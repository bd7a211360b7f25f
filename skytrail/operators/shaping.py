"""Shaping raw inputs into observation rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail.functions import (
    decode_payload,
    json_value,
    normalize_callsign,
    parse_json,
    parse_number,
    stamp_time,
)
from skytrail.schema import MESSAGE_FIELDS, MESSAGE_SCHEMA, OBSERVATION_COLUMNS, STATE_SLOTS

_NUMERIC_OBSERVATIONS = ("longitude", "latitude", "altitude_m", "speed_ms")


def explode_states(
    df: DataFrame, states: str = "states", keep: tuple[str, ...] = ("captured_at",), out: str = "state"
) -> DataFrame:
    """One row per state vector. A NULL or empty list gives no rows; a
    repeated snapshot gives its rows again."""
    return df.select(*keep, F.explode(states).alias(out))


def project_state(
    df: DataFrame, state: str = "state", slots: Mapping[str, int] = STATE_SLOTS
) -> DataFrame:
    """Named, typed columns from a state vector read by position.

    A slot past the vector's end is NULL (``get`` never fails on a short
    vector). Identity slots stay text; the measure slots are parsed with
    ``parse_number``. Other columns of ``df`` are kept in front.
    """
    v = F.col(state)
    cols: list[Column] = []
    for name, slot in slots.items():
        raw = F.get(v, slot)
        cols.append((parse_number(raw) if name in _NUMERIC_OBSERVATIONS else raw).alias(name))
    others = [c for c in df.columns if c != state]
    return df.select(*others, *cols)


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote the fields of a struct column and drop everything else."""
    return df.select(f"{col}.*")


def select_columns(df: DataFrame, columns: Mapping[str, str] | list[str] | tuple[str, ...]) -> DataFrame:
    """Choose columns, renaming them when given a ``{source: target}`` mapping."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def snapshots_to_observations(snapshots: DataFrame, callsign_default: str | None = None) -> DataFrame:
    """Observation rows from state-API snapshots: one per state vector.

    ``aircraft_id`` and ``country`` come unchanged from slots 0 and 2, the
    callsign from slot 1 normalised, the four measures from slots 5, 6, 7 and 9
    parsed as numbers, and ``observed_at`` is the snapshot's capture time.
    Works on batch and streaming input.
    """
    exploded = explode_states(snapshots)
    typed = project_state(exploded)
    callsign = (
        normalize_callsign("callsign")
        if callsign_default is None
        else normalize_callsign("callsign", callsign_default)
    )
    return typed.select(
        "aircraft_id",
        callsign.alias("callsign"),
        "country",
        *_NUMERIC_OBSERVATIONS,
        stamp_time("captured_at").alias("observed_at"),
    ).select(*OBSERVATION_COLUMNS)


JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# How Spark renders the bare words for numbers in a text field.
BARE_WORDS = ('"NaN"', '"INF"', '"+INF"', '"-INF"', '"Infinity"', '"+Infinity"', '"-Infinity"')


def _exact_text_field(parsed: Column, payload: Column, wire: str) -> Column:
    # Spark renders a number found in a text field anew (12.50 becomes "12.5");
    # the field's own text is taken from the payload instead. Only values that look
    # like a number, in a payload with one under that name, are looked up again. A
    # bare NaN or Infinity comes with quotation marks, which are dropped.
    own = json_value(payload, wire)
    bare = parsed.rlike(JSON_NUMBER) & payload.rlike(f'"{wire}"\\s*:\\s*[-0-9]')
    return (
        F.when(bare, F.when(own.rlike(JSON_NUMBER), own).otherwise(parsed))
        .when(parsed.isin(*BARE_WORDS), F.btrim(parsed, F.lit('"')))
        .otherwise(parsed)
    )


def message_fields(message: Column, payload: Column) -> dict[str, Column]:
    """Typed value of every message field by its wire name, from the parsed
    ``message`` and the ``payload`` text it was parsed from."""
    fields = {}
    for wire, _ in MESSAGE_FIELDS:
        field = message.getField(wire)
        if MESSAGE_SCHEMA[wire].dataType == T.StringType():
            field = _exact_text_field(field, payload, wire)
        fields[wire] = field
    return fields


def messages_to_observations(records: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Observation rows from topic records: one per record.

    The payload is decoded as UTF-8 and parsed once against the fixed message
    schema; malformed payloads become rows of NULLs rather than errors. Only
    the payload column and those in ``keep`` are read, so other record keys,
    offsets and times are pruned. Names in ``keep`` must not be those of message fields.
    The message passes through ``explode``, past which Spark pushes no filter: a
    later filter on its fields would otherwise parse it again for each of them.
    """
    payload = decode_payload(value)
    parsed = records.select(*keep, payload.alias("_payload"), F.explode(F.array(parse_json(payload))).alias("message"))
    fields = message_fields(F.col("message"), F.col("_payload"))
    flat = parsed.select(*keep, *[field.alias(wire) for wire, field in fields.items()])
    return select_columns(flat, {name: name for name in keep} | dict(MESSAGE_FIELDS))
