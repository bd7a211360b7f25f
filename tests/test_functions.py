import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from skytrail.functions import (
    encode_json,
    exact_mean,
    exact_mean_sql,
    normalize_callsign,
    parse_json,
    parse_number,
)
from skytrail.schema import MESSAGE_SCHEMA, OBSERVATION_COLUMNS


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_number_strict(spark):
    cases = {
        "-70.7912": -70.7912,
        "10058.4": 10058.4,
        "0": 0.0,
        "+5": 5.0,
        "1.": 1.0,
        ".5": 0.5,
        "1e3": 1000.0,
        "-2.5E-2": -0.025,
        "NaN": "nan",
        "-NaN": "nan",
        "Infinity": math.inf,
        "+Infinity": math.inf,
        "-Infinity": -math.inf,
        "false": None,
        "n/a": None,
        " 1 ": None,
        "1d": None,
        "nan": None,
        "inf": None,
        "0x10": None,
        "": None,
        None: None,
    }
    df = _one_col(spark, list(cases)).select("s", parse_number("s").alias("x"))
    got = {r.s: r.x for r in df.collect()}
    for text, want in cases.items():
        value = got[text]
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, (text, value)


def test_normalize_callsign_unicode_blanks(spark):
    # U+00A0 no-break space, U+3000 ideographic space, tabs and newlines.
    cases = {
        None: "Desconocido",
        "": "Desconocido",
        "        ": "",
        "AAA1    ": "AAA1",
        "\tEEE5\n": "EEE5",
        " LAN 42　": "LAN 42",
        "  lower case ": "lower case",
    }
    df = _one_col(spark, list(cases)).select("s", normalize_callsign("s").alias("c"))
    got = {r.s: r.c for r in df.collect()}
    assert got == cases


def test_exact_mean_rounds_half_away_from_zero(spark):
    rows = [
        ("a", 1.0), ("a", 1.01),            # 1.005 -> 1.01, not 1.00
        ("b", 2.67), ("b", 2.68),           # 2.675 -> 2.68
        ("c", 1.13), ("c", 1.14),           # 1.135 -> 1.14 (binary error would give 1.13)
        ("d", 100.0), ("d", float("inf")),  # an infinite speed gives +Infinity
        ("e", None), ("e", None),           # nothing to average
        ("f", -1.005), ("f", -1.005),       # negative halves go away from zero
        ("g", 1e25), ("g", 1.0),            # beyond the decimal range: double mean
        ("h", float("nan")), ("h", 3.0),
    ]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert got["a"] == 1.01
    assert got["b"] == 2.68
    assert got["c"] == 1.14
    assert got["d"] == math.inf
    assert got["e"] is None
    assert got["f"] == -1.01
    assert got["g"] == 5e24
    assert math.isnan(got["h"])
    df.createOrReplaceTempView("mean_cases")
    via_sql = {r.k: r.m for r in spark.sql(f"SELECT k, {exact_mean_sql('v')} AS m FROM mean_cases GROUP BY k").collect()}
    assert {k: str(v) for k, v in via_sql.items()} == {k: str(v) for k, v in got.items()}


def test_exact_mean_equals_decimal_arithmetic(spark):
    rng = random.Random(11)
    groups = [[0.004999999999999999], [0.004999999999999999] * 3, [0.005], [-0.005], [-0.004999999999999999], [0.01, 1e-20], [0.0]]
    groups += [[0.004999999999999999, 0.005000000000000001], [1e14, 0.01], [999999999.99, 0.0]]
    for _ in range(300):
        digits = rng.choice([2, 3, 17, 19])
        groups.append([round(rng.uniform(-1, 9) * rng.choice([0.001, 1, 300]), digits) for _ in range(rng.choice([1, 2, 4, 8]))])
    df = spark.createDataFrame([(i, v) for i, g in enumerate(groups) for v in g], "k int, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    for i, values in enumerate(groups):
        mean = sum(Fraction(repr(v)) for v in values) / len(values)
        rounded = math.floor(abs(mean) * 100 + Fraction(1, 2))
        assert got[i] == math.copysign(rounded / 100, mean), values


def test_message_codec_round_trip(spark):
    rows = [
        ("4b1805", "SWR92", "Switzerland", 8.5, 47.4, 11277.6, 236.1, 1793578060),
        (None, None, None, None, None, None, None, None),
        ("e9c52d", "", "Türkiye", -0.0, 0.0, float("nan"), float("inf"), 0),
        ("abc", 'quote " and \\ back', "x", -1e-7, 1e300, -float("inf"), 1.0, -5),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        OBSERVATION_COLUMNS, ["string"] * 3 + ["double"] * 4 + ["bigint"])))
    encoded = df.select(encode_json().alias("value"))
    texts = [r.value.decode("utf-8") for r in encoded.collect()]
    assert all(t.count('"id_vuelo"') == 1 and '"timestamp"' in t for t in texts)
    assert '"id_vuelo":null' in texts[1]
    back = encoded.select(parse_json(F.col("value").cast("string"), MESSAGE_SCHEMA).alias("m")).select("m.*")
    from tests.conftest import bag

    assert bag(back.collect()) == bag(rows)
