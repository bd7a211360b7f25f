"""Every job against the SQL stating its result, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from skytrail.jobs import bronze as jb
from skytrail.jobs import feed as jf
from skytrail.jobs import ingest as ji
from skytrail.jobs import layers as jl
from skytrail.jobs import reports as jr
from skytrail.jobs import steps as js
from skytrail.jobs import traffic as jt
from skytrail.jobs.tables import BRONZE_TABLE, MESSAGES_TABLE, SNAPSHOTS_TABLE
from tests.conftest import bag

CASES = [
    (jb.bronze_row_count, jb.BRONZE_ROW_COUNT_SQL),
    (jb.drop_incomplete, jb.COMPLETE_ROWS_SQL),
    (jb.filter_airborne, jb.AIRBORNE_ROWS_SQL),
    (jb.filter_bbox, jb.CORRIDOR_ROWS_SQL),
    (jb.inspect_bronze, jb.NEWEST_BRONZE_ROWS_SQL),
    (jb.discard_audit, jb.DISCARD_COUNTS_SQL),
    (jb.discard_causes, jb.DISCARD_CAUSES_SQL),
    (jl.build_silver, jl.SILVER_ROWS_SQL),
    (jl.build_gold, jl.GOLD_ROWS_SQL),
    (jl.refresh_layers, jl.GOLD_ROWS_SQL),
    (jl.publish_gold, jl.PUBLISHED_GOLD_ROWS_SQL),
    (jl.latest_silver, jl.NEWEST_SILVER_ROWS_SQL),
    (jr.top_countries, jr.TOP_COUNTRIES_SQL),
    (jr.highest_observations, jr.HIGHEST_OBSERVATIONS_SQL),
    (jr.fastest_countries, jr.FASTEST_COUNTRIES_SQL),
    (jr.country_traffic, jr.COUNTRY_TRAFFIC_SQL),
    (jr.country_speed, jr.COUNTRY_SPEED_SQL),
    (jr.altitude_speed_correlation, jr.ALTITUDE_SPEED_CORRELATION_SQL),
    (ji.snapshots_to_messages, ji.DECODED_SNAPSHOTS_SQL),
    (ji.snapshot_stream_to_bronze, ji.STREAMED_SNAPSHOTS_SQL),
    (ji.snapshots_to_gold, ji.SNAPSHOT_GOLD_SQL),
    (js.project_state, js.PROJECTED_STATES_SQL),
    (js.normalize_callsign, js.NORMALIZED_CALLSIGNS_SQL),
    (js.stamp_time, js.STAMPED_TIMES_SQL),
    (js.decode_payload, js.DECODED_PAYLOADS_SQL),
    (js.layer_scan, js.BRONZE_ROWS_SQL),
    (js.guarded_scan, js.BRONZE_ROWS_SQL),
    (js.dedup, js.SILVER_SURVIVORS_SQL),
    (js.aircraft_summary, js.AIRCRAFT_SUMMARY_SQL),
    (js.max_altitude, js.MAX_ALTITUDE_SQL),
    (js.mean_speed, js.MEAN_SPEED_SQL),
    (js.sightings, js.SIGHTINGS_SQL),
    (js.last_seen, js.LAST_SEEN_SQL),
    (js.last_position, js.LAST_POSITION_SQL),
    (js.filter_groups, js.BUSY_COUNTRIES_SQL),
    (js.latest_bronze, jb.NEWEST_BRONZE_ROWS_SQL),
    (js.preview, js.FASTEST_COUNTRIES_SHOWN_SQL),
    (ji.ingest_bronze, ji.STREAMED_MESSAGES_SQL),
    (ji.backfill_bronze, ji.BACKFILLED_MESSAGES_SQL),
    (ji.messages_to_gold, ji.MESSAGE_GOLD_SQL),
    (ji.late_arrivals, ji.LATE_ARRIVALS_SQL),
    (js.flatten_struct, js.PAYLOAD_FIELDS_SQL),
    (js.select_columns, js.RENAMED_FIELDS_SQL),
    (js.round_measure, js.ROUNDED_SPEEDS_SQL),
    (jf.topic_loss_audit, jf.TOPIC_LOSSES_SQL),
    (jf.bronze_freshness, jf.AIRCRAFT_LAG_SQL),
    (jf.flight_log, jf.FLIGHTS_SQL),
    (jf.lost_contact_alerts, jf.SILENT_AIRCRAFT_SQL),
    (jf.publish_snapshot_stream, ji.DECODED_SNAPSHOTS_SQL),
    (jt.close_encounters, jt.NEAR_AIRCRAFT_SQL),
    (jt.position_at, jt.TENTH_MINUTE_POSITIONS_SQL),
    (jt.peak_traffic, jt.BUSIEST_SECONDS_SQL),
    (jt.traffic_cube, jt.TRAFFIC_SUBTOTALS_SQL),
    (jt.sensor_anomalies, jt.IMPOSSIBLE_SIGHTINGS_SQL),
    (jb.compact_bronze, js.BRONZE_ROWS_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    for table in (BRONZE_TABLE, MESSAGES_TABLE, SNAPSHOTS_TABLE):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = job(spark, path).collect()
    expected = _duck(path).execute(sql).fetchall()
    assert bag(got) == bag(expected)
