"""Traffic questions against plain Python on made-up sightings, many of them near the poles and 180 degrees."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Row

from skytrail.jobs.tables import bronze
from skytrail.jobs.traffic import altitude_quantiles as altitude_job
from skytrail.operators import clean_observations, traffic
from skytrail.operators.feed import flight_log, flight_outline
from skytrail.schema import OBSERVATION_SCHEMA

R = 6_371_000


def distance(a, b):
    x, y = (tuple(math.radians(v) for v in (r.latitude, r.longitude)) for r in (a, b))
    h = math.sin((y[0] - x[0]) / 2) ** 2 + math.cos(x[0]) * math.cos(y[0]) * math.sin((y[1] - x[1]) / 2) ** 2
    return 2 * R * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(scope="module")
def silver(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        lat, lon = rng.choice([(90.0, 0.0), (89.95, 10.0), (-89.9, 0.0), (0.0, 180.0), (60.0, -180.0), (-33.4, -70.8)])
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.2, 0.2)))
        lon = (lon + rng.uniform(-0.3, 0.3) * (600 if abs(lat) > 89 else 1) + 180) % 360 - 180
        if i % 50 == 0:
            lon = 180.0
        aircraft = rng.choice(["a", "A", "b", "c", "d", "e", None, "é"])
        altitude = rng.choice([1000.0, 1200.0, 1300.5, 5000.0, 1e12, math.inf])
        rows.append((aircraft, "x", rng.choice(["Peru", None]), lon, lat, altitude, 9.0, rng.choice([None, rng.randrange(-400, 400)])))
    rows += [("f", "x", "Peru", 500.0, 99.0, 10.0, 1.0, 5), ("g", "x", "Chile", 1.0, 1.0, 10.0, 1.0, 21_590), ("g", "x", "Chile", 3.0, 2.0, 10.0, 1.0, 21_610)]
    return clean_observations(spark.createDataFrame(rows, OBSERVATION_SCHEMA).repartition(4)).cache()


def test_encounters_equal_comparing_all_pairs(silver):
    rows = [r for r in silver.collect() if r.aircraft_id and r.observed_at is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180 and r.altitude_m < math.inf]
    near = defaultdict(list)
    for a in rows:
        for b in rows:
            x, y = a.aircraft_id.lower(), b.aircraft_id.lower()
            if x < y and abs(a.observed_at - b.observed_at) <= 10 and abs(a.altitude_m - b.altitude_m) <= 300:
                d = distance(a, b)
                if d <= 9000:
                    near[x, y].append((d, a.observed_at, b.observed_at))
    found = {(r.aircraft_a, r.aircraft_b): r for r in traffic.close_encounters(silver).collect()}
    assert found.keys() == near.keys() and len(near) > 8
    for pair, hits in near.items():
        r, times = found[pair], [t for _, *ts in hits for t in ts]
        assert (r.near_pairs, r.first_at, r.last_at) == (len(hits), min(times), max(times))
        assert math.isclose(r.min_distance_m, min(hits)[0], abs_tol=1e-3)


def test_positions_and_peaks_do_not_depend_on_the_parts(silver, monkeypatch):
    whole = sorted(map(str, traffic.position_at(silver, every_s=7, gap_s=60).collect()))
    peaks = sorted(map(str, traffic.peak_traffic(silver, gap_s=60).collect()))
    assert sorted(map(str, traffic.peak_traffic(silver, gap_s=60, part_s=10).collect())) == peaks
    parts = traffic.with_next
    monkeypatch.setattr(traffic, "with_next", lambda rows, keys, columns, gap_s: parts(rows, keys, columns, gap_s, part_s=gap_s))
    assert sorted(map(str, traffic.position_at(silver, every_s=7, gap_s=60).collect())) == whole
    assert sorted(map(str, traffic.peak_traffic(silver, gap_s=60).collect())) == peaks


def test_positions_go_the_shorter_way_round(spark):
    rows = [("a", None, None, 179.0, 10.0, 1.0, 1.0, 0), ("a", None, None, -178.0, 13.0, 1.0, 1.0, 300),
            ("a", None, None, 180.0, 0.0, 1.0, 1.0, 400), ("a", None, None, 5.0, 0.0, 1.0, 1.0, 2201)]
    found = traffic.position_at(spark.createDataFrame(rows, OBSERVATION_SCHEMA), every_s=100)
    assert [tuple(r)[1:] for r in found.orderBy("position_time").collect()] == [
        (0, 10.0, 179.0), (100, 11.0, -180.0), (200, 12.0, -179.0), (300, 13.0, -178.0), (400, 0.0, -180.0)
    ]


def test_quantiles_lie_within_half_a_percent(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    heights = defaultdict(list)
    for r in clean_observations(bronze(spark, path)).where("observed_at is not null").collect():
        for day in (r.observed_at // 86400 * 86400, None):
            heights[r.country, day].append(r.altitude_m)
    found = altitude_job(spark, path).collect()
    assert {(r.country, r.day_start): r.observations for r in found} == {key: len(v) for key, v in heights.items()}
    for r in found:
        values = heights[r.country, r.day_start]
        for value, low, high in ((r.median_m, 0.49, 0.51), (r.p99_m, 0.985, 0.995)):
            assert sum(v < value for v in values) <= high * len(values) and sum(v <= value for v in values) >= low * len(values)


def test_a_span_of_days_needs_only_the_summaries(silver):
    summaries = traffic.daily_altitudes(silver)
    first = traffic.altitude_quantiles(summaries, last_day=-86400).where("day_start is null").collect()
    expected = silver.where("observed_at < 0").groupBy("country").count().collect()
    assert {r.country: r.observations for r in first} == {r.country: r["count"] for r in expected}


def test_anomalies_do_not_depend_on_the_parts(silver):
    whole = sorted(map(str, traffic.sensor_anomalies(silver, part_s=10**9).collect()))
    assert sorted(map(str, traffic.sensor_anomalies(silver, part_s=7).collect())) == whole
    assert {fault for r in traffic.sensor_anomalies(silver).collect() for fault in r.faults} == {"position", "altitude", "jump"}


def test_outlines_stay_near_every_sighting_and_hold_no_spare_point(spark, data_dir):
    def near(track, a, b):
        """Whether the sightings between two are within a kilometre of the even move from a to b."""
        for r in track:
            if a.observed_at < r.observed_at < b.observed_at:
                share = (r.observed_at - a.observed_at) / (b.observed_at - a.observed_at)
                way = (b.longitude - a.longitude + 180) % 360 - 180
                at = Row(latitude=a.latitude + share * (b.latitude - a.latitude), longitude=a.longitude + share * way)
                if distance(at, r) > 1000:
                    return False
        return True

    rng = random.Random(8)
    rows, lon, turn = [], 179.0, 0.0
    for t in range(0, 40_000, 20):  # a long flight over 180 degrees, in two parts
        turn = rng.uniform(-0.01, 0.01) if rng.random() < 0.02 else turn
        lon = (lon + 0.002 + 180) % 360 - 180
        rows.append(("long", None, "Fiji", lon, 10 + turn * (t % 900) / 20 + rng.uniform(0, 0.004), 9.0, 9.0, t))
    made = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    clean = clean_observations(bronze(spark, f"{data_dir}/sf0.001").unionByName(made)).where("abs(latitude) <= 90 and abs(longitude) <= 180").cache()
    tracks = defaultdict(list)
    for r in clean.where("observed_at is not null").orderBy("observed_at").collect():
        tracks[r.aircraft_id, r.callsign, r.country].append(r)
    flights = {(r.aircraft_id, r.callsign, r.country, r.started_at): r for r in flight_log(clean).collect()}
    found = flight_outline(clean).collect()
    assert len(found) == len(flights)
    for r in found:
        flight = flights[tuple(r[:4])]
        track = [s for s in tracks[tuple(r[:3])] if flight.started_at <= s.observed_at <= flight.ended_at]
        assert r.sightings == len(track) and {tuple(p) for p in r.path} <= {(s.observed_at, s.latitude, s.longitude) for s in track}
        times = [p.observed_at for p in r.path]
        assert times == sorted(set(times)) and (times[0], times[-1]) == (flight.started_at, flight.ended_at)
        assert all(near(track, a, b) for a, b in zip(r.path, r.path[1:]))
        assert not any(near(track, a, b) for a, b in zip(r.path, r.path[2:]))
    assert 3 < len(next(r.path for r in found if r.aircraft_id == "long")) < 500
