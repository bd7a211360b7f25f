"""Structured Streaming: exactly-once appends to a Parquet layer."""

from skytrail.streaming.sink import (
    ProgressLog,
    batch_folder_writer,
    micro_batch_run,
    stream_append,
    trigger_options,
)

__all__ = ["ProgressLog", "batch_folder_writer", "micro_batch_run", "stream_append", "trigger_options"]
