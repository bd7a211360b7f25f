"""String functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrail.schema import UNKNOWN_CALLSIGN

# White space at either end of a string, Unicode-aware: besides spaces it
# matches tabs, newlines, no-break (U+00A0) and ideographic (U+3000) spaces.
EDGE_BLANKS = r"(?U)^\s+|\s+$"


def normalize_callsign(col: Column | str, default: str = UNKNOWN_CALLSIGN) -> Column:
    """Callsign as the feed publishes it.

    NULL or the empty string become ``default``; anything else loses its
    leading and trailing white space, so a value of blanks only becomes "".
    Inner text and case are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(
        F.regexp_replace(c, EDGE_BLANKS, "")
    )
