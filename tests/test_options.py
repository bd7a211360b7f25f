"""Options handed to the Kafka connector (no broker is needed to build them)."""

from skytrail.sources import kafka_reader_options, kafka_writer_options
from skytrail.streaming import trigger_options


def test_reader_defaults_to_newest_offsets():
    opts = kafka_reader_options("broker:9092", "positions.raw")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "positions.raw",
                    "startingOffsets": "latest", "failOnDataLoss": "true"}


def test_reader_takes_start_and_limits_from_caller():
    opts = kafka_reader_options("b:1", "t", "earliest", maxOffsetsPerTrigger=1000)
    assert opts["startingOffsets"] == "earliest" and opts["maxOffsetsPerTrigger"] == "1000"


def test_writer_options():
    assert kafka_writer_options("b:1", "t", **{"kafka.acks": "all"}) == {
        "kafka.bootstrap.servers": "b:1", "topic": "t", "kafka.acks": "all"}


def test_triggers():
    assert trigger_options(None) == {}
    assert trigger_options("available_now") == {"availableNow": True}
    assert trigger_options("30 seconds") == {"processingTime": "30 seconds"}
