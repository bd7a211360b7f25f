"""Live traffic counts over restarts, and topic records set aside because Bronze can't hold them in full."""

import json
from datetime import datetime, timezone

from skytrail.operators.feed import contact_summaries, live_traffic, lost_contact_alerts, newest_traffic, spoilt_messages
from skytrail.plans.ingest import replay_quarantine
from skytrail.schema import TOPIC_RECORD_SCHEMA
from skytrail.sources import bronze_scan, land_records, landed_topic_stream
from skytrail.streaming import micro_batch_run, stream_append


def _sighting(aircraft, country, seconds, altitude=900.0, speed=80.0):
    fields = {"id_vuelo": aircraft, "pais": country, "longitud": 1.0, "latitud": 2.0}
    return json.dumps(fields | {"altitud": altitude, "velocidad": speed, "timestamp": seconds}).encode()


def test_traffic_goes_on_from_its_counts_and_takes_late_records(spark, scratch):
    def count(*values):
        land_records(spark.createDataFrame([(bytearray(v),) for v in values], "value binary"), f"{scratch}/topic")
        traffic = live_traffic(landed_topic_stream(spark, f"{scratch}/topic"))
        micro_batch_run(
            stream_append(traffic, f"{scratch}/updates", f"{scratch}/ck", "available_now", output_mode="update")
        )
        updates = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/updates")
        return {(r.hour_start, r.country): r.aircraft for r in newest_traffic(updates).collect()}

    first = count(
        _sighting("a", "Peru", 7200), _sighting("a", "Peru", 10799), _sighting("A", "Peru", 7300),
        _sighting("a", None, 7200), _sighting("b", "Peru", 7200, altitude=0.0), _sighting(None, "Peru", 7200),
        _sighting("c", "Peru", None), _sighting("d", "Peru", -1), b"plain text",
    )
    assert first == {(7200, "Peru"): 2, (7200, None): 1, (-3600, "Peru"): 1}
    later = count(_sighting("a", "Peru", 90_000), _sighting("a", "Peru", 7201), _sighting("late", "Peru", 7202))
    assert later == first | {(7200, "Peru"): 3, (90_000, "Peru"): 1}


def test_spoilt_messages_keep_their_bytes_and_name_what_is_lost(spark):
    # Payloads made up for the test, with the fields that an observation loses.
    cases = [
        (b'{"longitud":1,"latitud":NaN,"altitud":"NaN","velocidad":"Infinity","timestamp":5}', False),
        (b'{"altitud":null,"other":"n/a","id_vuelo":7}', False),
        (b"{}", False),
        (b'{"timestamp":1.5,"longitud":"3.5","velocidad":"n/a","latitud":{"a":1}}', ["longitud", "latitud", "velocidad", "timestamp"]),
        (b'{"altitud":true,"timestamp":99999999999999999999}', ["altitud", "timestamp"]),
        (b'{"longitud":1,"lat', None),
        (b'[{"longitud":1}]', None),
        (b"null", None),
        (b"plain text", None),
        (b"  ", None),
        (b"", None),
        (None, None),
    ]
    rows = [(None, v and bytearray(v), "t", 0, i, None, 0) for i, (v, _) in enumerate(cases)]
    found = spoilt_messages(spark.createDataFrame(rows + rows[3:7], TOPIC_RECORD_SCHEMA)).collect()
    got = sorted((r.offset, r.value and bytes(r.value), r.lost_fields) for r in found)
    assert got == [(i, v, lost) for i, (v, lost) in enumerate(cases) if lost is not False]
    assert spoilt_messages(spark.createDataFrame([], TOPIC_RECORD_SCHEMA)).collect() == []


def test_recovered_observations_reach_bronze_once(spark, scratch):
    # Payloads made up for the test, with formatting faults that can and can't be mended.
    good = (None, None, None, 1.5, None, None, None, None)
    cases = {
        b'{"longitud":"1.5"}': good,
        b' [ {"longitud":1.5} ] ': good,
        b'[{"callsign":12.50,"timestamp":"-1.5"}]': (None, "12.50", None, None, None, None, None, -2),
        b'{"id_vuelo":"a","altitud":"+1e3","velocidad":"n/a","timestamp":7.9}': ("a", None, None, None, None, 1000.0, None, 7),
        b'{"latitud":"","altitud":"1 000"}': None,
        b'{"timestamp":"99999999999999999999"}': None,
        b'[{"longitud":1.5},{"longitud":1.5}]': None,
        b'[[{"longitud":1.5}]]': None,
        b'[{"longitud":null}]': None,
        b"[{}]": None,
        b"[]": None,
        b'[{"longitud":1.5}': None,
        b'{"longitud":"1.5","lat': None,
        b'{"longitud":1.5}': None,
        b'"1.5"': None,
        b"": None,
        None: None,
    }
    rows = [(None, v and bytearray(v), "t", 0, i, None, 0) for i, v in enumerate(cases)]

    def replay(rows):
        land_records(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), f"{scratch}/topic")
        records = landed_topic_stream(spark, f"{scratch}/topic")
        found = replay_quarantine(records, f"{scratch}/quarantine", f"{scratch}/bronze", f"{scratch}/ck").collect()
        return sorted(tuple(r) for r in found), sorted(map(str, bronze_scan(spark, f"{scratch}/bronze").collect()))

    found, bronze = replay(rows + rows[:3])
    assert found == [("t", 0, i, *reading) for i, reading in enumerate(cases.values()) if reading]
    assert len(bronze) == 4
    assert replay(rows) == (found, bronze)
    later, bronze = replay([(None, bytearray(b'{"longitud":"1.5"}'), "t", 0, 99, None, 0)])
    assert later == [*found, ("t", 0, 99, *good)] and len(bronze) == 5
    left = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/quarantine").where("reading is null")
    assert {r.value and bytes(r.value) for r in left.collect()} == {v for v, reading in cases.items() if not reading} - {b'{"longitud":1.5}'}


def test_alerts_rise_end_and_are_taken_back_while_the_topic_goes_on(spark, scratch):
    def alerts(now, *values):
        rows = [(None, bytearray(v), "t", 0, 0, datetime.fromtimestamp(now, timezone.utc), 0) for v in values]
        land_records(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), f"{scratch}/topic")
        summaries = contact_summaries(landed_topic_stream(spark, f"{scratch}/topic"))
        micro_batch_run(stream_append(summaries, f"{scratch}/updates", f"{scratch}/ck", "available_now", output_mode="update"))
        updates = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/updates")
        return sorted((r.aircraft_id, r.last_seen_at, r.back_at, r.altitude_m) for r in lost_contact_alerts(updates).collect())

    landed = _sighting("b", "Peru", 1100, altitude=0.0)
    first = [_sighting("a", "Peru", 1000), _sighting("a", "Peru", 1000, altitude=950.0), _sighting("b", "Peru", 1000), landed]
    assert alerts(2800, *first) == []
    assert alerts(2801, b"plain text") == [("a", 1000, None, 950.0)]
    assert alerts(9000, _sighting("a", "Peru", 5000)) == [("a", 1000, 5000, 950.0), ("a", 5000, None, 900.0)]
    # Records that come late: one within the silence, one grounded, and a repeated one.
    late = [_sighting("a", "Peru", 2800), _sighting("a", "Peru", 5001, altitude=0.0), _sighting("a", "Peru", 1000)]
    assert alerts(9000, *late) == [("a", 2800, 5000, 900.0)]
    assert alerts(9000, _sighting("a", "Peru", 3200)) == []
