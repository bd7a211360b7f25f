"""One entry point per job, each taking ``(spark, source_dir)``.

``source_dir`` is the folder where the landed tables live as
``<table>.parquet``: ``state_snapshots`` (state-API responses),
``position_messages`` (topic records) and ``bronze_positions`` (the Bronze
layer). Jobs that write layers or checkpoints on the way put them in a fresh
folder below the session's ``spark.checkpoint.dir`` and return the result
read back from what they wrote.

``steps`` exposes each single step of the feed the same way, over the whole
tables, so that it can be inspected or checked on its own.

Beside each job sits SQL stating the same result over the same tables, for
testing with an independent engine (DuckDB). It is not used at run time.
"""
