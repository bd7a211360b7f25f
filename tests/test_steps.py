"""Steps whose output SQL cannot state (arrays, structs, JSON text): checked
against the tables read directly, plain Python, or an exact round trip."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytrail.functions import parse_json
from skytrail.jobs import steps
from skytrail.schema import MESSAGE_SCHEMA
from tests.conftest import bag
from tests.test_decoding import plain_python_parse

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_steps_keep_every_vector(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    table = pq.read_table(f"{path}/state_snapshots.parquet").to_pydict()
    got = steps.snapshot_scan(spark, path).collect()
    assert bag((r.snapshot_id, r.captured_at, None if r.states is None else tuple(map(tuple, r.states)))
               for r in got) == bag(
        (i, c, None if s is None else tuple(map(tuple, s)))
        for i, c, s in zip(table["snapshot_id"], table["captured_at"], table["states"]))
    vectors = steps.explode_states(spark, path).collect()
    expected = [(c, tuple(v)) for c, s in zip(table["captured_at"], table["states"]) for v in (s or [])]
    assert bag((r.captured_at, tuple(r.state)) for r in vectors) == bag(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_steps_follow_the_rules(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    values = pq.read_table(f"{path}/position_messages.parquet", columns=["value"]).to_pydict()["value"]
    expected = bag(plain_python_parse(v) for v in values)
    assert bag(steps.flatten_struct(spark, path).collect()) == expected
    assert bag(steps.select_columns(spark, path).collect()) == expected
    assert bag(tuple(r.message) if r.message else (None,) * 8 for r in steps.parse_json(spark, path).collect()) == expected
    assert steps.select_columns(spark, path).columns[0] == "aircraft_id"
    assert steps.flatten_struct(spark, path).columns[0] == "id_vuelo"


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_bronze_round_trips(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    encoded = steps.encode_json(spark, path)
    decoded = encoded.select(parse_json(F.col("value").cast("string"), MESSAGE_SCHEMA).alias("m")).select("m.*")
    assert bag(decoded.collect()) == bag(steps.layer_scan(spark, path).collect())


def _half_up(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("folder", FOLDERS)
def test_round_measure(spark, data_dir, folder):
    rows = steps.round_measure(spark, f"{data_dir}/{folder}").collect()
    assert bag((r.speed_ms, r.speed_rounded) for r in rows) == bag((r.speed_ms, _half_up(r.speed_ms)) for r in rows)
