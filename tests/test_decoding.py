import json
import math
import os
import re

from pyspark.sql import functions as F

from skytrail import operators as ops
from skytrail.functions import parse_json
from skytrail.schema import SNAPSHOT_SCHEMA, TOPIC_RECORD_SCHEMA
from skytrail.sources import snapshot_scan
from tests.conftest import bag

# Snapshots made up for the test: short vectors, an extra slot, blank and
# padded callsigns, and empty, NULL and missing state lists.
SNAPSHOT_LINES = [
    {"captured_at": 100, "states": [["a1", "AAA1    ", "Peru", 0, 0, -77.0, -12.0, 1000, False, 100.5],
                                    ["a2", None, "Chile", 0, 0, None, None, None, False, 0]]},
    {"captured_at": 130, "states": [["a3", "", "Peru", 0, 0, 1, 2, 3, False, 4, "extra"],
                                    ["a4", "    ", "Peru", 0, 0, 1, 2, 3, False, 4],
                                    ["a5", "\tEEE5\n", "Peru"]]},
    {"captured_at": 160, "states": []},
    {"captured_at": 190, "states": None},
    {"captured_at": 220},
]


def test_snapshot_documents(spark, scratch):
    path = f"{scratch}/snapshots.json"
    with open(path, "w") as f:
        for doc in SNAPSHOT_LINES:
            f.write(json.dumps(doc) + "\n")
    obs = ops.snapshots_to_observations(snapshot_scan(spark, path, fmt="json"))
    got = {r.aircraft_id: r for r in obs.collect()}
    assert len(got) == 5 and obs.count() == 5
    assert [got[k].callsign for k in ["a1", "a2", "a3", "a4", "a5"]] == [
        "AAA1", "Desconocido", "Desconocido", "", "EEE5"]
    assert (got["a1"].longitude, got["a1"].latitude, got["a1"].altitude_m, got["a1"].speed_ms) == (
        -77.0, -12.0, 1000.0, 100.5)
    assert got["a1"].observed_at == 100 and got["a5"].observed_at == 130
    assert (got["a5"].longitude, got["a5"].speed_ms, got["a5"].country) == (None, None, "Peru")
    assert got["a2"].speed_ms == 0.0 and got["a2"].altitude_m is None


def test_repeated_snapshot_gives_rows_again(spark):
    vec = ["abc123", "XY1     ", "Chile", "1", "2", "-70.5", "-33.25", "NaN", "false", "12"]
    snaps = spark.createDataFrame([(1, 500, [vec]), (2, 500, [vec]), (3, 501, [])], SNAPSHOT_SCHEMA)
    rows = ops.snapshots_to_observations(snaps).collect()
    assert len(rows) == 2 and bag([rows[0]]) == bag([rows[1]])
    assert math.isnan(rows[0].altitude_m) and rows[0].speed_ms == 12.0 and rows[0].callsign == "XY1"


_FIELDS = [("id_vuelo", str), ("callsign", str), ("pais", str), ("longitud", float),
           ("latitud", float), ("altitud", float), ("velocidad", float), ("timestamp", int)]
_SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


class _NumberText(str):
    """A JSON number kept as the text it was written with."""


def plain_python_parse(value):
    """Plain-Python statement of the message rules, one record at a time."""
    empty = (None,) * 8
    if value is None:
        return empty
    try:
        doc = json.loads(value.decode("utf-8", "replace"), parse_float=_NumberText, parse_int=_NumberText)
    except ValueError:
        return empty
    if not isinstance(doc, dict):
        return empty
    out = []
    for name, kind in _FIELDS:
        v = doc.get(name)
        if v is None:
            out.append(None)
        elif kind is str:
            out.append(v if isinstance(v, str) else json.dumps(v))
        elif kind is float:
            if isinstance(v, _NumberText):
                out.append(float(v))
            elif isinstance(v, float):
                out.append(v)
            elif isinstance(v, str) and v in _SPECIAL:
                out.append(_SPECIAL[v])
            else:
                out.append(None)
        else:
            is_whole = isinstance(v, _NumberText) and re.fullmatch(r"-?[0-9]+", v)
            out.append(int(v) if is_whole and -2**63 <= int(v) < 2**63 else None)
    return tuple(out)


# Payloads made up for the test, one per rule of the message format.
MESSAGE_CASES = [
    b'{"id_vuelo": "a", "callsign": "X1", "pais": "Peru", "longitud": -77, "latitud": -12.5, '
    b'"altitud": 1000, "velocidad": 100.25, "timestamp": 100}',
    b'{"id_vuelo": "b", "altitud": "n/a", "velocidad": "202.17", "timestamp": 17.5}',
    b'{"id_vuelo": "c", "latitud": NaN, "velocidad": Infinity, "longitud": -Infinity, "altitud": "NaN"}',
    b'{"id_vuelo": "d", "squawk": "7700", "pais": "T\\u00fcrkiye", "callsign": "  padded  "}',
    '{"id_vuelo": "e", "pais": "Curaçao"}'.encode("utf-8"),
    b'{"id_vuelo": "f", "callsign": "BV',
    b"radar feed restarted",
    b'[{"id_vuelo": "g"}]',
    b"",
    None,
    b'{"id_vuelo": null, "velocidad": "null", "timestamp": 99999999999999999999}',
    b'{"id_vuelo": 12.50, "callsign": 1e5, "pais": -7, "altitud": "+INF", "velocidad": "-INF", "latitud": "INF"}',
    b'{"id_vuelo": "12.50", "callsign": true, "pais": "x", "altitud": "Infinity", "velocidad": -Infinity}',
    b'{"meta": {"callsign": 12.50, "velocidad": "INF"}, "callsign": 12.5, "velocidad": 3, "altitud": "-INF"}',
    b'{"a": [{"pais": 7.0}, "]}", {"x": {}}], "pais": "}, \\"pais\\": 7.00", "id_vuelo": 7.00, "b": {"id_vuelo": 7.0}}',
    b'{"callsign": "INF", "altitud": Infinity, "velocidad": "+INF", "b": {"latitud": "INF"}}',
]


def test_message_rules(spark):
    records = spark.createDataFrame([(v,) for v in MESSAGE_CASES], "value binary")
    got = ops.messages_to_observations(records).collect()
    assert bag(got) == bag(plain_python_parse(v) for v in MESSAGE_CASES)


def test_parsed_messages_hold_no_quoted_infinity(spark):
    texts = spark.createDataFrame([('{"velocidad": "-INF", "altitud": "Infinity", "callsign": "+INF"}',)], "value string")
    (row,) = texts.select(parse_json("value").alias("m")).select("m.velocidad", "m.altitud", "m.callsign").collect()
    assert tuple(row) == (None, float("inf"), "+INF")


def test_messages_match_plain_python_on_landed_topic(spark, data_dir):
    for folder in ["sf0.01", "odd"]:
        path = f"{data_dir}/{folder}/position_messages.parquet"
        if not os.path.exists(path):
            continue
        records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
        got = ops.messages_to_observations(records).collect()
        values = [r.value for r in records.select("value").collect()]
        assert bag(got) == bag(plain_python_parse(v) for v in values), folder


def test_records_are_keyless_json(spark):
    obs = spark.createDataFrame([("a", "B", "C", 1.0, 2.0, 3.0, 4.0, 5)],
                                "aircraft_id string, callsign string, country string, longitude double, "
                                "latitude double, altitude_m double, speed_ms double, observed_at bigint")
    from skytrail.sources import observations_to_records

    (rec,) = observations_to_records(obs, "positions.raw").collect()
    assert rec.key is None and rec.topic == "positions.raw"
    doc = json.loads(rec.value.decode("utf-8"))
    assert list(doc) == ["id_vuelo", "callsign", "pais", "longitud", "latitud", "altitud", "velocidad", "timestamp"]
    assert re.fullmatch(r"\{.*\}", rec.value.decode("utf-8"))


def test_published_messages_round_trip(spark, data_dir, scratch):
    from skytrail.plans.ingest import publish_observations
    from skytrail.sources import landed_topic_scan

    for folder in ["sf0.01", "odd"]:
        path = f"{data_dir}/{folder}"
        if not os.path.isdir(path):
            continue
        snapshots = snapshot_scan(spark, path, glob="state_snapshots.parquet")
        observations = ops.snapshots_to_observations(snapshots)
        landed = publish_observations(observations, landing_path=f"{scratch}/{folder}")
        records = landed_topic_scan(spark, landed)
        assert records.where("key IS NOT NULL OR topic <> 'positions.raw'").count() == 0
        assert bag(ops.messages_to_observations(records).collect()) == bag(observations.collect())


def test_late_arrivals_match_plain_python(spark, data_dir):
    from collections import defaultdict

    for folder in ["sf0.01", "odd"]:
        path = f"{data_dir}/{folder}/position_messages.parquet"
        if not os.path.exists(path):
            continue
        records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
        got = ops.late_arrivals(records, limit_s=300).collect()
        buckets = defaultdict(lambda: [0, 0, 0, None])
        for r in records.select("value", F.unix_seconds("timestamp").alias("t")).collect():
            b = buckets[r.t // 3600 * 3600]
            b[0] += 1
            observed = plain_python_parse(r.value)[7]
            if observed is not None:
                b[1] += 1
                lag = r.t - observed
                b[2] += lag > 300
                b[3] = lag if b[3] is None else max(b[3], lag)
        assert bag(got) == bag((k, *v) for k, v in buckets.items()), folder


def test_api_json_documents_decode_like_landed_rows(spark, data_dir, scratch):
    """The landed snapshots rewritten as the API's own JSON (text slots quoted,
    numbers and booleans bare) decode to the same observations."""
    import pyarrow.parquet as pq

    text_slots = {0, 1, 2, 14}

    def as_json(i, slot):
        if slot is None:
            return "null"
        if i in text_slots:
            return json.dumps(slot)
        try:
            json.loads(slot)
            return slot
        except ValueError:
            return json.dumps(slot)

    path = f"{data_dir}/sf0.01/state_snapshots.parquet"
    table = pq.read_table(path).to_pydict()
    lines = []
    for captured, states in zip(table["captured_at"], table["states"]):
        doc = {"captured_at": captured}
        if states is not None:
            vectors = []
            for v in states:
                slots = [as_json(i, s) for i, s in enumerate(v)]
                vectors.append("[" + ", ".join(slots) + "]")
            doc_text = json.dumps(doc)[:-1] + ', "states": [' + ", ".join(vectors) + "]}"
        else:
            doc_text = json.dumps({**doc, "states": None})
        lines.append(doc_text)
    with open(f"{scratch}/snapshots.json", "w") as f:
        f.write("\n".join(lines) + "\n")
    from_json_docs = ops.snapshots_to_observations(snapshot_scan(spark, f"{scratch}/snapshots.json", fmt="json"))
    from_parquet = ops.snapshots_to_observations(snapshot_scan(spark, path))
    assert bag(from_json_docs.collect()) == bag(from_parquet.collect())


def test_api_time_field_name(spark, scratch):
    # A response shaped like the state API's own, made up for the test.
    doc = {"time": 1793596488, "states": [["e9c52d", "BVI4410 ", "Chile", 1793596483, 1793596486,
                                           -68.9317, -38.7849, 11551.92, False, 242.66]]}
    with open(f"{scratch}/api.json", "w") as f:
        f.write(json.dumps(doc) + "\n")
    obs = ops.snapshots_to_observations(snapshot_scan(spark, f"{scratch}/api.json", fmt="json", time_field="time"))
    (row,) = obs.collect()
    assert (row.aircraft_id, row.callsign, row.observed_at, row.speed_ms) == ("e9c52d", "BVI4410", 1793596488, 242.66)
