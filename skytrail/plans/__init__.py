"""The jobs of the feed, chained from operators and sources:

* ingestion -- snapshots to messages, topic records or snapshots to Bronze
  (streaming, checkpointed), batch backfill of Bronze;
* layers    -- Silver and Gold rebuilds, Bronze inspection, JDBC publication;
* reports   -- SQL reports over a Silver view;
* chains    -- whole runs from snapshots or topic records to Gold.
"""
