from skytrail.__main__ import _parser, run
from skytrail.schema import OBSERVATION_SCHEMA
from tests.test_cleaning import EDGE_ROWS


def test_refresh_and_report_commands(spark, scratch, capsys):
    bronze = f"{scratch}/bronze"
    spark.createDataFrame(EDGE_ROWS, OBSERVATION_SCHEMA).write.parquet(bronze)
    args = _parser().parse_args(["refresh", "--bronze", bronze, "--silver", f"{scratch}/silver", "--gold", f"{scratch}/gold"])
    run(args, spark)
    assert "raw 15 kept 7 discarded 8 gold 4" in capsys.readouterr().out
    run(_parser().parse_args(["report", "top_countries", "--silver", f"{scratch}/silver"]), spark)
    assert "Peru" in capsys.readouterr().out
    run(_parser().parse_args(["report", "all", "--silver", f"{scratch}/silver"]), spark)
    out = capsys.readouterr().out
    assert "top_countries" in out and "highest_observations" in out and "fastest_countries" in out
    run(_parser().parse_args(["inspect", "--bronze", bronze, "--rows", "3"]), spark)
    assert "Bronze rows: 15" in capsys.readouterr().out


def test_stream_commands_run_once(spark, scratch):
    from skytrail.schema import SNAPSHOT_SCHEMA, TOPIC_RECORD_SCHEMA
    from skytrail.sources import bronze_scan

    landed = f"{scratch}/records"
    record = (None, b'{"id_vuelo": "r1", "timestamp": 5}', "positions.raw", 0, 0, None, 0)
    spark.createDataFrame([record], TOPIC_RECORD_SCHEMA).write.parquet(landed)
    snaps = f"{scratch}/snapshots"
    vec = ["s1", "S1", "Chile", "1", "2", "-70.5", "-33.25", "9000", "false", "120.5"]
    spark.createDataFrame([(1, 500, [vec])], SNAPSHOT_SCHEMA).write.parquet(snaps)
    bronze = f"{scratch}/bronze"
    run(_parser().parse_args(["ingest", "--landed", landed, "--bronze", bronze,
                              "--checkpoint", f"{scratch}/ck1", "--once"]), spark)
    run(_parser().parse_args(["snapshots", "--landed", snaps, "--bronze", bronze,
                              "--checkpoint", f"{scratch}/ck2", "--once"]), spark)
    assert sorted(r.aircraft_id for r in bronze_scan(spark, bronze).collect()) == ["r1", "s1"]


def test_report_on_missing_silver_fails_clearly(spark, scratch):
    import pytest

    from skytrail.sources import LayerUnavailable

    with pytest.raises(LayerUnavailable):
        run(_parser().parse_args(["report", "top_countries", "--silver", f"{scratch}/none"]), spark)


def test_interval_trigger_is_parsed():
    args = _parser().parse_args(["ingest", "--landed", "x", "--bronze", "b", "--checkpoint", "c", "--every", "30 seconds"])
    assert args.every == "30 seconds" and not args.once


def test_snapshots_are_published_once_each(spark, scratch):
    from skytrail.schema import SNAPSHOT_SCHEMA
    from skytrail.sources import landed_topic_scan

    vector = ["p1", " P1 ", "Peru", "1", "2", "-77.5", "-12.25", "3000", "false", "150.5"]
    command = ["publish-snapshots", "--landed", f"{scratch}/landed", "--records", f"{scratch}/topic",
               "--checkpoint", f"{scratch}/ck", "--once"]
    for snapshot_id, expected in ((1, 2), (2, 4)):
        spark.createDataFrame([(snapshot_id, 500, [vector] * 2)], SNAPSHOT_SCHEMA).write.mode("append").parquet(f"{scratch}/landed")
        run(_parser().parse_args(command), spark)
        assert landed_topic_scan(spark, f"{scratch}/topic").count() == expected
