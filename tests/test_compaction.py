"""Compacting Bronze between two runs of the stream that fills it."""

import json
import random
from pathlib import Path

import pytest

from skytrail.plans import ingest
from skytrail.plans.compaction import compact_bronze
from skytrail.schema import OBSERVATION_SCHEMA
from skytrail.sources import bronze_scan, land_records, landed_topic_stream
from skytrail.streaming import micro_batch_run
from tests.conftest import bag


def test_a_stream_goes_on_in_the_compacted_layer(spark, scratch):
    def land(first, n):
        values = [(bytearray(json.dumps({"id_vuelo": f"a{i // 2}", "altitud": i / 3}).encode()),) for i in range(first, first + n)]
        land_records(spark.createDataFrame([*values, (None,), (bytearray(b'{"altitud":NaN}'),)], "value binary").repartition(5), f"{scratch}/topic")

    def ingest_to(path):
        records = landed_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=2)
        micro_batch_run(ingest.ingest_bronze(records, path, f"{scratch}/ck", "available_now"))

    old, new = f"{scratch}/bronze", f"{scratch}/compacted"
    land(0, 40)
    ingest_to(old)
    rows = bronze_scan(spark, old).collect()
    done = compact_bronze(spark, old, new)
    assert done.files_before >= 5 and (done.files_after, done.rows) == (1, len(rows))
    assert bag(bronze_scan(spark, new).collect()) == bag(rows) == bag(bronze_scan(spark, old).collect())

    commits = Path(scratch) / "ck" / "commits"
    # A stream that stopped before noting its last batch writes that batch again.
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    ingest_to(new)
    assert bag(bronze_scan(spark, new).collect()) == bag(rows)
    land(100, 4)
    ingest_to(new)
    assert bronze_scan(spark, new).count() == len(rows) + 6
    with pytest.raises(Exception, match="already exists"):
        compact_bronze(spark, old, new)


def test_large_files_do_not_end_up_in_one(spark, scratch):
    rng = random.Random(1)
    old, new = f"{scratch}/bronze", f"{scratch}/compacted"

    def append(name, rows, files):
        made_up = [(f"a{i}", None, "P", *(rng.random() for _ in range(4)), i) for i in range(rows)]
        spark.createDataFrame(made_up, OBSERVATION_SCHEMA).repartition(files).write.parquet(f"{old}/{name}")

    append("compacted-before", 24_000, 8)
    append("streamed-since", 400, 40)
    sizes = [p.stat().st_size for p in Path(old).rglob("*.parquet") if p.is_file()]
    limit = 2 * max(sizes) + 40_000
    setting = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(setting, "64m")
    try:
        done = compact_bronze(spark, old, new, limit)
        assert spark.conf.get(setting) == "64m"
    finally:
        spark.conf.unset(setting)
    merged = [p.stat().st_size for p in Path(new).rglob("*.parquet") if p.is_file()]
    assert done.files_before == len(sizes) > 30 and done.files_after == len(merged) <= 6
    assert max(merged) <= limit
    assert bag(bronze_scan(spark, new).collect()) == bag(bronze_scan(spark, old).collect())


def test_a_layer_without_rows_stays_one(spark, scratch):
    spark.createDataFrame([], OBSERVATION_SCHEMA).write.parquet(f"{scratch}/bronze")
    done = compact_bronze(spark, f"{scratch}/bronze", f"{scratch}/compacted")
    assert done.rows == 0 and bronze_scan(spark, f"{scratch}/compacted").count() == 0
