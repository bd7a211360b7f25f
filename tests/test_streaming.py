import glob
import os


from skytrail import operators as ops
from skytrail.plans.ingest import backfill_bronze, ingest_bronze, snapshot_stream_to_bronze
from skytrail.schema import SNAPSHOT_SCHEMA, TOPIC_RECORD_SCHEMA
from skytrail.sources import bronze_scan, landed_topic_scan, landed_topic_stream, snapshot_stream
from skytrail.streaming import micro_batch_run
from tests.conftest import bag


def _records(spark, ids, first_offset):
    rows = [
        (None, f'{{"id_vuelo": "{i}", "altitud": {100 + n}, "velocidad": 50.5, "timestamp": {1000 + n}}}'.encode(),
         "positions.raw", 0, first_offset + n, None, 0)
        for n, i in enumerate(ids)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def _land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")
    (part,) = glob.glob(f"{folder}/{name}/part-*.parquet")
    os.rename(part, f"{folder}/{name}.parquet")


def _run(spark, landing, bronze, checkpoint):
    stream = landed_topic_stream(spark, landing, glob="*.parquet", max_files_per_trigger=1)
    micro_batch_run(ingest_bronze(stream, bronze, checkpoint, trigger="available_now"))


def test_restart_neither_loses_nor_repeats(spark, scratch):
    landing, staging = f"{scratch}/landing", f"{scratch}/staging"
    bronze, checkpoint = f"{scratch}/bronze", f"{scratch}/checkpoint"
    os.makedirs(landing)
    first = _records(spark, ["a", "b", "a"], 0)
    second = _records(spark, ["c", "d"], 3)
    _land(first, staging, "first")
    os.rename(f"{staging}/first.parquet", f"{landing}/first.parquet")
    _run(spark, landing, bronze, checkpoint)
    assert bronze_scan(spark, bronze).count() == 3

    _land(second, staging, "second")
    os.rename(f"{staging}/second.parquet", f"{landing}/second.parquet")
    _run(spark, landing, bronze, checkpoint)
    expected = ops.messages_to_observations(first.union(second)).collect()
    assert bag(bronze_scan(spark, bronze).collect()) == bag(expected)

    # Forget that the last batch was committed, as if the driver died right
    # after writing it: the restart replays it and must not add it twice.
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _run(spark, landing, bronze, checkpoint)
    assert bag(bronze_scan(spark, bronze).collect()) == bag(expected)


def test_backfill_shares_bronze_with_stream(spark, scratch):
    landing, staging = f"{scratch}/landing", f"{scratch}/staging"
    bronze, checkpoint = f"{scratch}/bronze", f"{scratch}/checkpoint"
    os.makedirs(landing)
    streamed = _records(spark, ["s1", "s2"], 10)
    _land(streamed, staging, "live")
    os.rename(f"{staging}/live.parquet", f"{landing}/live.parquet")
    _run(spark, landing, bronze, checkpoint)
    missed = _records(spark, ["m1", "m1", "m2"], 0)
    backfill_bronze(missed, bronze)
    expected = ops.messages_to_observations(streamed.union(missed)).collect()
    assert bag(bronze_scan(spark, bronze).collect()) == bag(expected)
    assert landed_topic_scan(spark, landing).count() == 2


def test_snapshot_stream_equals_batch(spark, scratch):
    landing = f"{scratch}/snapshots"
    vec = ["abc123", " XY1 ", "Chile", "1", "2", "-70.5", "-33.25", "9000", "false", "120.5"]
    snaps = spark.createDataFrame([(1, 500, [vec, vec[:3]]), (2, 501, None), (3, 502, [vec])], SNAPSHOT_SCHEMA)
    snaps.write.parquet(landing)
    query = snapshot_stream_to_bronze(
        snapshot_stream(spark, landing), f"{scratch}/bronze", f"{scratch}/ck", trigger="available_now")
    micro_batch_run(query)
    streamed = bronze_scan(spark, f"{scratch}/bronze").collect()
    assert bag(streamed) == bag(ops.snapshots_to_observations(snaps).collect())
    assert len(streamed) == 3


def test_landed_stream_start_position(spark, scratch):
    import datetime

    landing = f"{scratch}/landing"
    utc = datetime.timezone.utc
    rows = [(None, b'{"id_vuelo": "old"}', "positions.raw", 0, 0, datetime.datetime(2026, 11, 2, 0, 0, tzinfo=utc), 0),
            (None, b'{"id_vuelo": "new"}', "positions.raw", 0, 1, datetime.datetime(2026, 11, 3, 0, 0, tzinfo=utc), 0)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(landing)
    # 2026-11-02 12:00:00 UTC
    stream = landed_topic_stream(spark, landing, starting_timestamp_ms=1793620800000)
    micro_batch_run(ingest_bronze(stream, f"{scratch}/bronze", f"{scratch}/ck", trigger="available_now"))
    assert [r.aircraft_id for r in bronze_scan(spark, f"{scratch}/bronze").collect()] == ["new"]


def test_two_streams_share_bronze(spark, scratch):
    """A topic stream and a snapshot stream append to one Bronze folder with
    their own checkpoints; neither hides or skips the other's batches."""
    landing, staging = f"{scratch}/landing", f"{scratch}/staging"
    os.makedirs(landing)
    records = _records(spark, ["t1", "t2"], 0)
    _land(records, staging, "records")
    os.rename(f"{staging}/records.parquet", f"{landing}/records.parquet")
    snaps_dir = f"{scratch}/snapshots"
    vec = ["s1", "S1", "Chile", "1", "2", "-70.5", "-33.25", "9000", "false", "120.5"]
    snaps = spark.createDataFrame([(1, 500, [vec])], SNAPSHOT_SCHEMA)
    snaps.write.parquet(snaps_dir)
    bronze = f"{scratch}/bronze"
    _run(spark, landing, bronze, f"{scratch}/ck-topic")
    micro_batch_run(snapshot_stream_to_bronze(snapshot_stream(spark, snaps_dir), bronze, f"{scratch}/ck-snap",
                                              trigger="available_now"))
    expected = ops.messages_to_observations(records).collect() + ops.snapshots_to_observations(snaps).collect()
    assert bag(bronze_scan(spark, bronze).collect()) == bag(expected)


def test_published_messages_stream_into_bronze(spark, scratch):
    from skytrail.plans.ingest import publish_observations

    vec = ["p1", " P1 ", "Peru", "1", "2", "-77.5", "-12.25", "3000", "false", "150.5"]
    snaps = spark.createDataFrame([(1, 500, [vec, vec[:3]]), (2, 530, [vec])], SNAPSHOT_SCHEMA)
    observations = ops.snapshots_to_observations(snaps)
    landing = f"{scratch}/topic"
    publish_observations(observations, landing_path=landing)
    _run(spark, landing, f"{scratch}/bronze", f"{scratch}/ck")
    publish_observations(observations, landing_path=landing)
    _run(spark, landing, f"{scratch}/bronze", f"{scratch}/ck")
    assert bag(bronze_scan(spark, f"{scratch}/bronze").collect()) == bag(observations.collect() * 2)


def test_progress_is_logged(spark, scratch, caplog):
    import logging
    import time as clock

    from skytrail.streaming import ProgressLog

    landing, staging = f"{scratch}/landing", f"{scratch}/staging"
    os.makedirs(landing)
    _land(_records(spark, ["a", "b", "c"], 0), staging, "one")
    os.rename(f"{staging}/one.parquet", f"{landing}/one.parquet")
    listener = ProgressLog()
    spark.streams.addListener(listener)
    try:
        with caplog.at_level(logging.INFO, logger="skytrail"):
            _run(spark, landing, f"{scratch}/bronze", f"{scratch}/ck")
            deadline = clock.time() + 10
            while "batch 0: 3 rows" not in caplog.text and clock.time() < deadline:
                clock.sleep(0.2)
        assert "batch 0: 3 rows" in caplog.text
    finally:
        spark.streams.removeListener(listener)


def test_files_per_batch_caps_output_files(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    records = _records(spark, [f"a{i}" for i in range(40)], 0).repartition(6)
    records.write.parquet(f"{landing}/many")
    stream = landed_topic_stream(spark, landing)
    micro_batch_run(ingest_bronze(stream, f"{scratch}/bronze", f"{scratch}/ck", trigger="available_now",
                                  files_per_batch=1))
    written = glob.glob(f"{scratch}/bronze/*/part-*.parquet")
    assert len(written) == 1 and bronze_scan(spark, f"{scratch}/bronze").count() == 40


def test_stream_jobs_leave_no_running_query(spark, data_dir):
    from skytrail.jobs import ingest as ingest_jobs

    folder = f"{data_dir}/sf0.001"
    for job in (ingest_jobs.ingest_bronze, ingest_jobs.snapshot_stream_to_bronze, ingest_jobs.messages_to_gold):
        assert job(spark, folder).count() > 0
    assert not [q for q in spark.streams.active if q.isActive]
