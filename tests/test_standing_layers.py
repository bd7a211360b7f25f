"""Tables stored as folders, layers that last between runs, and failures that must leave data alone."""

import glob
import math
import os

import pytest

from skytrail import operators as ops
from skytrail.jobs import feed, ingest, steps
from skytrail.jobs.tables import BRONZE_TABLE, MESSAGES_TABLE, SNAPSHOTS_TABLE
from skytrail.operators.feed import flight_log
from skytrail.plans.chains import messages_to_gold
from skytrail.plans.ingest import ingest_bronze
from skytrail.schema import OBSERVATION_SCHEMA
from skytrail.sources import bronze_scan, landed_topic_stream
from skytrail.streaming import micro_batch_run
from tests.conftest import bag


def _messages(spark, path, ids):
    rows = [(bytearray(f'{{"id_vuelo":"{i}","timestamp":1}}'.encode()),) for i in ids]
    from skytrail.sources import land_records

    land_records(spark.createDataFrame(rows, "value binary"), path)


def _append(spark, topic, bronze, checkpoint):
    micro_batch_run(ingest_bronze(landed_topic_stream(spark, topic), bronze, checkpoint, trigger="available_now"))
    return sorted(r.aircraft_id for r in bronze_scan(spark, bronze).collect())


def test_tables_stored_as_folders_give_the_same_rows(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    for table in (BRONZE_TABLE, MESSAGES_TABLE, SNAPSHOTS_TABLE):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    jobs = [
        ingest.snapshots_to_messages, ingest.snapshots_to_gold, ingest.snapshot_stream_to_bronze, ingest.ingest_bronze,
        ingest.backfill_bronze, ingest.messages_to_gold, ingest.late_arrivals, steps.project_state, steps.stamp_time,
        steps.normalize_callsign, steps.decode_payload, steps.flatten_struct, steps.select_columns, feed.flight_log,
    ]
    for job in jobs:
        rows = job(spark, scratch).collect()
        assert rows and bag(rows) == bag(job(spark, source).collect()), job.__name__


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        ingest.ingest_bronze(spark, scratch).collect()


def test_new_checkpoint_loses_nothing_and_other_spelling_repeats_nothing(spark, scratch):
    _messages(spark, f"{scratch}/one", ["a", "b"])
    assert _append(spark, f"{scratch}/one", f"{scratch}/bronze", f"{scratch}/ck") == ["a", "b"]
    os.rename(f"{scratch}/ck", f"{scratch}/lost")
    _messages(spark, f"{scratch}/two", ["c"])
    assert _append(spark, f"{scratch}/two", f"{scratch}/bronze", f"{scratch}/ck") == ["a", "b", "c"]
    os.remove(f"{scratch}/ck/commits/0")  # as if the run had died before it recorded the batch
    for crc in glob.glob(f"{scratch}/ck/commits/.0.crc"):
        os.remove(crc)
    assert _append(spark, f"{scratch}/two", f"{scratch}/bronze", f"file://{scratch}/ck") == ["a", "b", "c"]


def test_timeout_raises_and_leaves_silver_and_gold(spark, scratch):
    for i in range(30):
        _messages(spark, f"{scratch}/topic", [f"x{i}"])
    slow = landed_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
    with pytest.raises(TimeoutError):
        messages_to_gold(spark, slow, *(f"{scratch}/{x}" for x in ("bronze", "ck", "silver", "gold")), timeout_s=1)
    assert not os.path.exists(f"{scratch}/silver") and not os.path.exists(f"{scratch}/gold")
    assert not spark.streams.active


def test_flights_are_joined_across_parts(spark):
    times = [0, 1800, 3601, 5000, 90_000, 90_001, None]
    rows = [("a", "c", "p", float(i), 1.0, 10.0 + i, 5.0, t) for i, t in enumerate(times)]
    silver = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    for part_s in (100, 10**6):
        found = sorted((r.started_at, r.ended_at, r.start_longitude, r.end_longitude, r.sightings) for r in flight_log(silver, 1800, part_s).collect())
        assert found == [(0, 1800, 0.0, 1.0, 2), (3601, 5000, 2.0, 3.0, 2), (90_000, 90_001, 4.0, 5.0, 2)]


@pytest.mark.parametrize(
    "payload,callsign",
    [
        ('{"meta":{"callsign":9},"callsign":"123AB"}', "123AB"),
        ('{"meta":{"callsign":9},"callsign":"12"}', "12"),
        ('{"meta":{"callsign":9},"callsign":12.50}', "12.50"),
        ('{"callsign":12.50}', "12.50"),
        ('{"callsign":NaN}', "NaN"),
        ('{"callsign":"12.50"}', "12.50"),
    ],
)
def test_text_fields_keep_their_text(spark, payload, callsign):
    records = spark.createDataFrame([(bytearray(payload.encode()),)], "value binary")
    assert ops.messages_to_observations(records).first().callsign == callsign
