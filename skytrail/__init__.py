"""Aircraft position telemetry on Spark.

The package turns landed state-API snapshots and position-topic records into
typed observations, keeps them in Parquet layers (Bronze as received, Silver
cleaned, Gold summarised per aircraft), answers the traffic, altitude and
speed reports over Silver, and copies Gold to a serving database over JDBC.

Sub-packages:

* ``functions``  -- column expressions (parsing, normalising, rounding).
* ``operators``  -- ``DataFrame -> DataFrame`` steps (cleaning, summaries, top-k).
* ``sources``    -- reading and writing layers, topics, snapshots and JDBC.
* ``streaming``  -- exactly-once micro-batch appends with checkpoints.
* ``plans``      -- the jobs chained from those parts.
* ``jobs``       -- one entry point per job, taking a session and the folder
  that holds the landed tables.
"""

__version__ = "0.1.0"
