import random

from hypothesis import given, settings
from hypothesis import strategies as st

from skytrail import operators as ops
from skytrail.plans import reports
from skytrail.schema import OBSERVATION_SCHEMA
from tests.conftest import bag

_ALTITUDES = [100.0, 200.0, 300.0, 1e12, float("inf"), 0.0, float("nan"), None]
_TIMES = [1, 2, 3, 4, None]


def _rows(seed, size):
    rng = random.Random(seed)
    rows = []
    for _ in range(size):
        aircraft = rng.choice(["a", "b", "c", "A", None])
        row = (aircraft, rng.choice(["X1", "", None]), rng.choice(["Peru", "Chile", None]),
               rng.choice([1.0, 2.0, None]), rng.choice([1.0, -1.0]), rng.choice(_ALTITUDES),
               rng.choice([10.0, 20.0, 0.0]), rng.choice(_TIMES))
        rows.extend([row] * rng.choice([1, 1, 1, 3, 20]))
    return rows


@settings(max_examples=12, deadline=None)
@given(seed=st.integers(0, 10_000), size=st.integers(0, 40), n=st.integers(1, 6), sample=st.sampled_from([None, 1, 3]))
def test_pruned_top_k_equals_full(spark, seed, size, n, sample):
    bronze = spark.createDataFrame(_rows(seed, size), OBSERVATION_SCHEMA)
    usable = ops.filter_airborne(ops.drop_incomplete(bronze))
    silver = ops.clean_observations(bronze)
    by_altitude = ops.dedup_observations(ops.top_candidates(usable, n, "altitude_m", sample_rows=sample))
    assert bag(reports.highest_observations(by_altitude, n).collect()) == bag(
        reports.highest_observations(silver, n).collect())
    by_time = ops.dedup_observations(ops.top_candidates(usable, n, "observed_at", sample_rows=sample))
    assert bag(ops.latest_silver(by_time, n).collect()) == bag(ops.latest_silver(silver, n).collect())
