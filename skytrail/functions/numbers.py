"""Numeric functions: strict number parsing, rounding and exact means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything looser (blanks, "1d", hex) is not a
# number in the feed.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_TEXT = r"^[+-]?NaN\z"
POSITIVE_INFINITY_TEXT = r"^\+?Infinity\z"
NEGATIVE_INFINITY_TEXT = "-Infinity"

# Decimal type used for exact means: 21 integer and 17 fractional digits, which
# hold every digit of doubles from 0.1 up. Smaller ones have more decimals; what is
# cut off of them is summed apart.
EXACT_MEAN_TYPE = "DECIMAL(38,17)"
SMALL_VALUE_TYPE = "DECIMAL(38,36)"
# Doubles are averaged at this share of their size, so that no sum of finite
# values overflows; a power of two changes no digit.
MEAN_SHARE = 2.0**-64


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number(text: Column | str) -> Column:
    """Double from the text of a JSON number.

    Decimal text with optional sign, fraction or exponent gives its value;
    ``NaN`` and ``Infinity`` (optionally signed) give those values; NULL and
    any other text give NULL.
    """
    t = _col(text)
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast(T.DoubleType()))
        .when(t.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(t.rlike(POSITIVE_INFINITY_TEXT), F.lit(float("inf")))
        .when(t == NEGATIVE_INFINITY_TEXT, F.lit(float("-inf")))
    )


def round_measure(col: Column | str, scale: int = 2) -> Column:
    """Round half away from zero (``round``, not the banker's ``bround``)."""
    return F.round(_col(col), scale)


def exact_mean(col: str, scale: int = 2) -> Column:
    """Aggregate: arithmetic mean of a double column, rounded half away from zero.

    The values are summed as the decimals they print as, and the sum is divided in
    whole numbers, so a mean such as 1.005 rounds to 1.01 instead of falling to 1.00
    through binary error, and one just below a half stays below. A group holding a
    value no such decimal can carry (an infinity, NaN, or a magnitude of 1e21 or
    more) takes the double mean instead, which is then +Infinity, -Infinity or
    NaN as IEEE arithmetic gives it. NULLs are ignored; a group of NULLs gives
    NULL. Every piece is a plain aggregate, so Spark combines it map-side.
    """
    return F.expr(exact_mean_sql(col, scale))


def exact_mean_sql(column: str, scale: int = 2) -> str:
    """``exact_mean`` as Spark SQL text, for reports written in SQL."""
    return mean_of_parts_sql(mean_parts_sql(column), scale)


def mean_parts_sql(column: str) -> dict[str, str]:
    """Aggregates from which an exact mean can be told; to merge those of several groups, sum each."""
    dec = f"try_cast({column} AS {EXACT_MEAN_TYPE})"
    return {
        "n_values": f"count({column})",
        "n_decimals": f"count({dec})",
        "total": f"try_sum({dec})",
        "cut": f"sum(CASE WHEN abs({column}) < 0.1D THEN CAST({column} AS {SMALL_VALUE_TYPE}) - CAST({dec} AS {SMALL_VALUE_TYPE}) END)",
        "share": f"sum({column} * {MEAN_SHARE!r}D)",
    }


def mean_of_parts_sql(parts: dict[str, str], scale: int = 2) -> str:
    """The exact mean from ``mean_parts_sql`` or from columns that hold them."""
    unit = 10**scale
    count, n, total, cut, share = parts.values()
    cut = f"coalesce({cut}, 0)"
    whole = f"floor(abs({total}))"
    fraction = f"CAST(abs({total}) - {whole} AS {SMALL_VALUE_TYPE}) + CASE WHEN {total} < 0 THEN -{cut} ELSE {cut} END"
    halves = f"CAST({2 * unit} * {whole} AS DECIMAL(38,0)) + CAST(floor({2 * unit} * ({fraction})) AS DECIMAL(38,0))"
    rounded = f"CAST(({halves} + {n}) div (2 * {n}) AS DOUBLE) / {unit}"
    return (
        f"CASE WHEN {n} = {count} AND abs({total}) < {n} * 1e15D THEN "
        f"CASE WHEN {total} < 0 THEN -({rounded}) ELSE {rounded} END "
        f"ELSE round({share} / nullif({count}, 0) / {MEAN_SHARE!r}D, {scale}) END"
    )
