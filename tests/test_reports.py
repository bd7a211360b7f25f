from pyspark.sql import functions as F

from skytrail import operators as ops
from skytrail.functions import exact_mean
from skytrail.plans import reports
from skytrail.schema import OBSERVATION_SCHEMA


def _silver(spark):
    rows = []
    for i in range(5):
        rows.append((f"f{i}", "F", "FIVE", 1.0, 1.0, 100.0 + i, 200.0, 10 + i))
    for i in range(6):
        rows.append((f"s{i}", "S", "SIX", 1.0, 1.0, 100.0 + i, 100.0 + i * 0.01, 10 + i))
    for i in range(7):
        rows.append((f"n{i}", None, None, 1.0, 1.0, 50.0, 300.0, 10 + i))
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_filter_groups_is_strict(spark):
    kept = ops.filter_groups(_silver(spark), ["country"], [exact_mean("speed_ms").alias("avg_speed_ms")], 5)
    assert sorted((r.country or "") for r in kept.collect()) == ["", "SIX"]


def test_fastest_countries_report(spark):
    rows = [tuple(r) for r in reports.fastest_countries(_silver(spark)).collect()]
    assert rows == [(None, 300.0), ("SIX", 100.03)]  # 100.025 rounds half away from zero


def test_top_countries_and_highest(spark):
    silver = _silver(spark)
    assert [tuple(r) for r in reports.top_countries(silver, 2).collect()] == [(None, 7), ("SIX", 6)]
    highest = reports.highest_observations(silver, 3).collect()
    assert [(r.callsign, r.altitude_m) for r in highest] == [("S", 105.0), ("F", 104.0), ("S", 104.0)]


def test_preview_caps_display_only(spark):
    silver = _silver(spark)
    assert ops.preview(silver, 4).count() == 4 and silver.count() == 18
    assert ops.country_traffic(silver).agg(F.sum("observations")).first()[0] == 18
