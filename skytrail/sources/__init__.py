"""Reading and writing: Parquet layers, topic records, snapshots, JDBC, SQL views."""
from skytrail.sources.layers import (
    LayerUnavailable,
    bronze_scan,
    guarded_scan,
    layer_append,
    layer_overwrite,
    layer_scan,
)
from skytrail.sources.snapshots import snapshot_scan, snapshot_stream
from skytrail.sources.topic import (
    kafka_reader_options,
    kafka_writer_options,
    land_records,
    landed_topic_scan,
    landed_topic_stream,
    observations_to_records,
    topic_batch,
    topic_publish,
    topic_source,
)
from skytrail.sources.views import sql_view

__all__ = [
    "LayerUnavailable",
    "bronze_scan",
    "guarded_scan",
    "kafka_reader_options",
    "kafka_writer_options",
    "land_records",
    "landed_topic_scan",
    "landed_topic_stream",
    "layer_append",
    "layer_overwrite",
    "layer_scan",
    "observations_to_records",
    "snapshot_scan",
    "snapshot_stream",
    "sql_view",
    "topic_batch",
    "topic_publish",
    "topic_source",
]
