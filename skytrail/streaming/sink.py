"""Exactly-once micro-batch appends into a shared Parquet layer.

Spark's plain file sink keeps its own commit log inside the output folder:
readers then ignore every file the log does not list, and a second query
(another checkpoint, or a batch backfill) writing to the same folder is
silently skipped. Bronze takes appends from several writers, so each micro-
batch is written instead to its own sub-folder, named from the stream and the
batch id. A batch replayed after a failure has the same id and the same
offsets: if its folder was committed, the replay is skipped; if the earlier
attempt died before committing, the replay rewrites only that folder. With a
replayable source and the checkpoint, every record lands exactly once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from skytrail.sources.layers import LAYER_COMPRESSION
from skytrail.workspace import write_committed


def _query_id(batch: DataFrame) -> str:
    """Id of the streaming query that ``batch`` belongs to.

    Its checkpoint keeps it, so it is the same after a restart, however the
    checkpoint's path is spelt, and a new one when a lost checkpoint is made anew.
    """
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query_id:
        raise RuntimeError("Batches can only be written from inside a streaming query")
    return query_id


def batch_folder_writer(
    path: str,
    fmt: str = "parquet",
    compression: str | None = LAYER_COMPRESSION,
    files_per_batch: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing batch ``n`` to ``path/stream-<query id>-<n>``.

    ``files_per_batch`` caps the files each batch writes (a coalesce, no
    shuffle): a topic with many partitions and frequent triggers would
    otherwise leave many small files for every later rebuild to list.
    """
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{root}/stream-{_query_id(batch)}-{batch_id:012d}"
        spark = batch.sparkSession
        if write_committed(spark, target):
            return
        if files_per_batch:
            batch = batch.coalesce(files_per_batch)
        writer = batch.write.mode("overwrite").format(fmt)
        if compression:
            writer = writer.option("compression", compression)
        writer.save(target)

    return write


def trigger_options(trigger: str | None) -> dict:
    """Keyword arguments of ``DataStreamWriter.trigger``.

    ``None`` runs micro-batches back to back until stopped; ``"available_now"``
    processes what is available, in as many batches as the source limits
    allow, then stops; any other text is a processing-time interval such as
    ``"30 seconds"``.
    """
    if trigger is None:
        return {}
    if trigger == "available_now":
        return {"availableNow": True}
    return {"processingTime": trigger}


def stream_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    query_name: str | None = None,
    files_per_batch: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query appending every micro-batch of ``stream`` to ``path``.

    The checkpoint records the source offsets of each batch; after a stop the
    query resumes where it left off, without losing or repeating records.
    With ``output_mode="update"`` an aggregate's changed rows are appended.
    """
    sink = batch_folder_writer(path, files_per_batch=files_per_batch)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    opts = trigger_options(trigger)
    if opts:
        writer = writer.trigger(**opts)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def micro_batch_run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query to finish (an ``available_now`` run), and surface its
    failure, if any, as an exception.

    A query still running after ``timeout_s`` is stopped and raises
    ``TimeoutError``, so that nothing is built from part of its input; it goes on
    from its checkpoint when started again.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"Streaming query {query.name or query.id} had not caught up after {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"Streaming query {query.name or query.id} failed: {err}")
    return query


class ProgressLog(StreamingQueryListener):
    """Logs one line per finished micro-batch: rows read, rows per second and
    time spent, so a long-running ingestion can be watched from its log."""

    def __init__(self, logger_name: str = "skytrail") -> None:
        self._log = logging.getLogger(logger_name)

    def onQueryStarted(self, event) -> None:
        self._log.info("stream %s started (run %s)", event.name or event.id, event.runId)

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self._log.info(
            "stream %s batch %d: %d rows, %.0f rows/s, %d ms",
            p.name or p.id,
            p.batchId,
            p.numInputRows,
            p.processedRowsPerSecond or 0.0,
            p.durationMs.get("triggerExecution", 0),
        )

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            self._log.error("stream %s failed: %s", event.id, event.exception)
        else:
            self._log.info("stream %s stopped", event.id)
