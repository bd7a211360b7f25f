"""The strict number parser and callsign normalisation against plain Python,
on random text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skytrail.functions import normalize_callsign, parse_number

_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
# Unicode White_Space: tab to carriage return, space, U+0085, no-break space,
# ogham mark, the en quad to hair space range, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic spaces.
_BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def python_number(s):
    if s is None:
        return None
    if _DECIMAL.fullmatch(s):
        return float(s)
    if re.fullmatch(r"[+-]?NaN", s):
        return math.nan
    if s in ("Infinity", "+Infinity"):
        return math.inf
    if s == "-Infinity":
        return -math.inf
    return None


def python_callsign(s):
    if s is None or s == "":
        return "Desconocido"
    return s.strip(_BLANKS)


number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ", max_size=12),
    st.sampled_from(["NaN", "-NaN", "Infinity", "-Infinity", "+Infinity", "nan", "inf", "1d", "0x1p3", "1e400"]),
    st.builds(lambda a, b: f"{a}.{b}", st.integers(-10**6, 10**6), st.integers(0, 10**4)),
)
callsign_text = st.one_of(
    st.none(),
    st.text(alphabet=_BLANKS + "AZ09\u200b", max_size=10),
)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(number_text, min_size=1, max_size=60))
def test_parse_number_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.x for r in df.select("i", parse_number("s").alias("x")).collect()}
    for i, t in enumerate(texts):
        assert _same(got[i], python_number(t)), repr(t)


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(callsign_text, min_size=1, max_size=60))
def test_callsign_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.c for r in df.select("i", normalize_callsign("s").alias("c")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_callsign(t), repr(t)
