import math

from pyspark.sql import functions as F

from skytrail import operators as ops
from skytrail.schema import OBSERVATION_SCHEMA
from tests.conftest import bag

NAN = float("nan")

# Bronze rows built for the test: complete and incomplete readings, grounded
# ones, exact repeats, same-second twins, NULL keys and a row of NULLs.
EDGE_ROWS = [
    ("a1", "AAA1", "Peru", -77.0, -12.0, 1000.0, 100.0, 100),     # kept
    ("a1", "AAA1", "Peru", -77.0, -12.0, 1000.0, 100.0, 100),     # exact repeat
    ("a1", "AAA1", "Peru", -76.0, -11.0, 2000.0, 150.01, 160),    # kept; newest, not highest
    ("a1", "AAA1", "Peru", -76.5, -11.5, 3000.0, 120.0, 130),     # kept; arrives out of order
    ("a1", "AAA2", "Peru", -75.0, -10.0, 500.0, 90.0, 190),       # new callsign, new Gold row
    ("a2", "CCC1", "Chile", None, -33.0, 900.0, 80.0, 100),       # incomplete
    ("a2", "CCC1", "Chile", -70.0, -33.0, NAN, 80.0, 130),        # NaN altitude
    ("a2", "CCC1", "Chile", -70.0, -33.0, 0.0, 80.0, 160),        # grounded, limit is strict
    ("a2", "CCC1", "Chile", -70.0, -33.0, -15.0, 80.0, 190),      # below ground
    ("a3", "", None, 0.0, 0.0, 800.0, 1.0, 100),                  # zero coordinates are valid
    ("a3", "", None, 0.0, 0.0, 9000.0, 0.0, 100),                 # not airborne, must not win
    ("a3", "", None, 1.0, 1.0, 850.0, 1.01, 130),                 # mean 1.005 -> 1.01
    (None, "BBB1", "Spain", 2.0, 41.0, 700.0, 70.0, 100),         # NULL id, loses the tie
    (None, "BBB2", "Spain", 3.0, 42.0, 750.0, 75.0, 100),         # NULL id, wins
    (None, None, None, None, None, None, None, None),             # broken message
]

EXPECTED_SILVER = [
    ("a1", "AAA1", "Peru", -77.0, -12.0, 1000.0, 100.0, 100),
    ("a1", "AAA1", "Peru", -76.0, -11.0, 2000.0, 150.01, 160),
    ("a1", "AAA1", "Peru", -76.5, -11.5, 3000.0, 120.0, 130),
    ("a1", "AAA2", "Peru", -75.0, -10.0, 500.0, 90.0, 190),
    ("a3", "", None, 0.0, 0.0, 800.0, 1.0, 100),
    ("a3", "", None, 1.0, 1.0, 850.0, 1.01, 130),
    (None, "BBB2", "Spain", 3.0, 42.0, 750.0, 75.0, 100),
]

EXPECTED_GOLD = [
    ("a1", "AAA1", "Peru", 3000.0, 123.34, 3, 160, -11.0, -76.0),
    ("a1", "AAA2", "Peru", 500.0, 90.0, 1, 190, -10.0, -75.0),
    ("a3", "", None, 850.0, 1.01, 2, 130, 1.0, 1.0),
    (None, "BBB2", "Spain", 750.0, 75.0, 1, 100, 42.0, 3.0),
]


def edge_bronze(spark):
    return spark.createDataFrame(EDGE_ROWS, OBSERVATION_SCHEMA)


def test_silver_rules(spark):
    silver = ops.clean_observations(edge_bronze(spark))
    assert bag(silver.collect()) == bag(EXPECTED_SILVER)


def test_discard_audit(spark):
    (row,) = ops.discard_audit(edge_bronze(spark)).collect()
    assert (row.raw_rows, row.kept_rows, row.discarded_rows) == (15, 7, 8)
    (empty,) = ops.discard_audit(edge_bronze(spark).limit(0)).collect()
    assert (empty.raw_rows, empty.kept_rows, empty.discarded_rows) == (0, 0, 0)


def test_discard_causes_add_up(spark):
    (row,) = ops.discard_causes(edge_bronze(spark)).collect()
    # incomplete: NULL longitude, NaN altitude, the NULL row; grounded: 0 and
    # -15 altitude, zero speed; duplicates: the exact repeat and the NULL-id twin.
    assert row.asDict() == {"raw_rows": 15, "incomplete_rows": 3, "grounded_rows": 3,
                            "duplicate_rows": 2, "kept_rows": 7}


def test_filters_keep_repeats_and_extremes(spark):
    rows = EDGE_ROWS + [
        ("z", "Z", "X", 1.0, 1.0, 1e12, float("inf"), 5),
        ("z", "Z", "X", 1.0, 1.0, 1e12, float("inf"), 5),
        ("z", "Z", "X", 1.0, 1.0, 10.0, -float("inf"), 6),
        ("z", "Z", "X", NAN, 1.0, 10.0, 10.0, 7),
    ]
    bronze = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    complete = ops.drop_incomplete(bronze)
    assert complete.count() == 12 + 3
    airborne = ops.filter_airborne(complete)
    assert airborne.count() == 9 + 2
    assert airborne.where(F.col("speed_ms") == float("inf")).count() == 2


def test_filter_bbox_bounds_inclusive(spark):
    rows = [
        ("in", None, None, -85.0, -55.0, None, None, None),
        ("in", None, None, -65.0, 13.0, None, None, None),
        ("out", None, None, -64.99, 0.0, None, None, None),
        ("out", None, None, -70.0, 13.01, None, None, None),
        ("nan", None, None, NAN, 0.0, None, None, None),
        ("nan", None, None, -70.0, NAN, None, None, None),
        ("null", None, None, None, 0.0, None, None, None),
    ]
    bronze = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    assert [r.aircraft_id for r in ops.filter_bbox(bronze).collect()] == ["in", "in"]
    widened = ops.filter_bbox(bronze, lat_max=90.0, lon_max=0.0)
    assert sorted(r.aircraft_id for r in widened.collect()) == ["in", "in", "out", "out"]


def test_silver_is_independent_of_order_and_idempotent(spark):
    bronze = edge_bronze(spark)
    shuffled = bronze.repartition(5, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
    a = ops.clean_observations(bronze).collect()
    b = ops.clean_observations(shuffled).collect()
    assert bag(a) == bag(b)
    again = ops.clean_observations(spark.createDataFrame(a, OBSERVATION_SCHEMA)).collect()
    assert bag(again) == bag(a)


def test_top_k_orders(spark):
    bronze = edge_bronze(spark)
    newest = ops.latest_bronze(bronze, 3).collect()
    assert [r.observed_at for r in newest] == [190, 190, 160]
    assert [r.aircraft_id for r in newest[:2]] == ["a1", "a2"]
    silver = ops.clean_observations(bronze)
    latest = ops.latest_silver(silver, 10).collect()
    assert [(r.aircraft_id, r.observed_at) for r in latest][:3] == [("a1", 190), ("a1", 160), ("a1", 130)]
    assert latest[-1].aircraft_id is None
