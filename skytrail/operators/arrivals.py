"""Arrival lateness of topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail.functions import decode_payload, parse_json
from skytrail.schema import MESSAGE_SCHEMA

# Only the payload's time is needed; parsing against that one field skips
# converting the other seven (each field is parsed on its own, so the result
# for this field is the same as with the full message schema).
_TIME_ONLY = T.StructType([MESSAGE_SCHEMA["timestamp"]])


def late_arrivals(records: DataFrame, limit_s: int = 300, bucket_s: int = 3600) -> DataFrame:
    """Per bucket of record time (epoch seconds, hourly by default): records,
    records whose payload carries an observation time, records that arrived
    more than ``limit_s`` seconds after that time, and the largest such lag.

    The lag is the record's create time minus the payload's observation time;
    it is only measurable here, since Bronze keeps the payload alone. One hash
    aggregate keyed by bucket, folded map-side.
    """
    received = F.unix_seconds(F.col("timestamp"))
    observed = parse_json(decode_payload("value"), _TIME_ONLY).getField("timestamp")
    timed = records.select(received.alias("_received"), observed.alias("_observed"))
    lag = F.col("_received") - F.col("_observed")
    bucket = F.col("_received") - F.pmod(F.col("_received"), F.lit(bucket_s))
    return timed.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_observed").alias("timed_records"),
        F.count_if(lag > limit_s).alias("late_records"),
        F.max(lag).alias("max_lag_s"),
    )
