"""Streamed Bronze equals the batch parse and the plain-Python message rules,
for random payloads split over several landed files."""

import json
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from skytrail import operators as ops
from skytrail.plans.ingest import ingest_bronze
from skytrail.schema import TOPIC_RECORD_SCHEMA
from skytrail.sources import bronze_scan, landed_topic_stream
from skytrail.streaming import micro_batch_run
from tests.conftest import bag
from tests.test_decoding import plain_python_parse

_value = st.one_of(st.none(), st.integers(-10**6, 10**6), st.floats(allow_nan=False, allow_infinity=False),
                   st.sampled_from(["NaN", "Infinity", "-Infinity", "n/a", "12.5", "", " x "]))
_doc = st.fixed_dictionaries({}, optional={k: _value for k in
                                           ["id_vuelo", "callsign", "pais", "longitud", "latitud",
                                            "altitud", "velocidad", "timestamp", "squawk"]})
# Payloads made up for the test, including broken and non-object ones.
_payload = st.one_of(
    _doc.map(lambda d: json.dumps(d).encode()),
    st.sampled_from([b"", b"radar feed restarted", b'{"id_vuelo": "trunc', b"[1, 2]", None]),
)


@settings(max_examples=6, deadline=None)
@given(batches=st.lists(st.lists(_payload, min_size=1, max_size=15), min_size=1, max_size=3))
def test_streamed_bronze_matches_rules(spark, batches):
    scratch = tempfile.mkdtemp(prefix="skytrail-test-")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    offset = 0
    for i, payloads in enumerate(batches):
        rows = [(None, p, "positions.raw", 0, offset + n, None, 0) for n, p in enumerate(payloads)]
        offset += len(rows)
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{landing}/part{i}")
    stream = landed_topic_stream(spark, landing, max_files_per_trigger=1)
    micro_batch_run(ingest_bronze(stream, f"{scratch}/bronze", f"{scratch}/ck", trigger="available_now"))
    streamed = bag(bronze_scan(spark, f"{scratch}/bronze").collect())
    all_payloads = [p for payloads in batches for p in payloads]
    assert streamed == bag(plain_python_parse(p) for p in all_payloads)
    records = spark.createDataFrame([(None, p, "t", 0, 0, None, 0) for p in all_payloads], TOPIC_RECORD_SCHEMA)
    assert streamed == bag(ops.messages_to_observations(records).collect())
