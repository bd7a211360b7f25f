"""Command line: run one job of the feed against explicit paths.

    spark-submit --py-files skytrail.zip skytrail/__main__.py refresh \\
        --bronze s3a://lake/bronze --silver s3a://lake/silver --gold s3a://lake/gold
    python -m skytrail ingest --kafka broker:9092 --topic positions.raw \\
        --bronze /lake/bronze --checkpoint /lake/_checkpoints/bronze
    python -m skytrail report fastest_countries --silver /lake/silver

Session settings (master, memory, shuffle partitions, checkpoint folder) come
from spark-submit or spark-defaults, as for any Spark application.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

REPORTS = ("top_countries", "highest_observations", "fastest_countries", "country_traffic", "country_speed")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="skytrail", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="stream topic records into Bronze")
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--landed", help="folder of landed topic record files")
    ing.add_argument("--topic", default="positions.raw")
    ing.add_argument("--starting-offsets", default="latest", help="Kafka start when there is no checkpoint")
    ing.add_argument("--bronze", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--once", action="store_true", help="process what is available, then stop")
    ing.add_argument("--every", help='start a micro-batch at this interval, such as "30 seconds"')
    ing.add_argument("--files-per-batch", type=int, help="cap on files written per micro-batch")

    snap = sub.add_parser("snapshots", help="stream landed snapshots into Bronze")
    snap.add_argument("--landed", required=True)
    snap.add_argument("--format", default="parquet", choices=["parquet", "json"])
    snap.add_argument("--time-field", default="captured_at", help='name of the response time field ("time" in the API)')
    snap.add_argument("--bronze", required=True)
    snap.add_argument("--checkpoint", required=True)
    snap.add_argument("--once", action="store_true")
    snap.add_argument("--every", help='start a micro-batch at this interval, such as "30 seconds"')

    send = sub.add_parser("publish-snapshots", help="publish landed snapshots to the position topic, one message per state vector")
    send.add_argument("--landed", required=True, help="folder of landed snapshots")
    to = send.add_mutually_exclusive_group(required=True)
    to.add_argument("--kafka", help="bootstrap servers")
    to.add_argument("--records", help="folder for topic record files")
    send.add_argument("--topic", default="positions.raw")
    send.add_argument("--format", default="parquet", choices=["parquet", "json"])
    send.add_argument("--time-field", default="captured_at", help='name of the response time field ("time" in the API)')
    send.add_argument("--checkpoint", required=True)
    send.add_argument("--once", action="store_true")
    send.add_argument("--every", help='start a micro-batch at this interval, such as "30 seconds"')

    back = sub.add_parser("backfill", help="append all topic records to Bronze in one batch")
    old = back.add_mutually_exclusive_group(required=True)
    old.add_argument("--kafka", help="bootstrap servers")
    old.add_argument("--landed", help="folder of landed topic record files")
    back.add_argument("--topic", default="positions.raw")
    back.add_argument("--bronze", required=True)

    ref = sub.add_parser("refresh", help="rebuild Silver, then Gold")
    ref.add_argument("--bronze", required=True)
    ref.add_argument("--silver", required=True)
    ref.add_argument("--gold", required=True)

    pub = sub.add_parser("publish", help="copy Gold into the serving table")
    pub.add_argument("--gold", required=True)
    pub.add_argument("--url", required=True)
    pub.add_argument("--table", required=True)
    pub.add_argument("--user")
    pub.add_argument("--password")
    pub.add_argument("--driver")
    pub.add_argument("--partitions", type=int, default=8, help="concurrent connections")

    ins = sub.add_parser("inspect", help="Bronze row count and newest rows")
    ins.add_argument("--bronze", required=True)
    ins.add_argument("--rows", type=int, default=20)

    rep = sub.add_parser("report", help="a SQL report over the Silver layer")
    rep.add_argument("name", choices=REPORTS + ("all",))
    rep.add_argument("--silver", required=True)
    rep.add_argument("--rows", type=int, default=20, help="rows to display")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    from skytrail import operators as ops
    from skytrail.plans import ingest, layers, reports
    from skytrail.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
    from skytrail.sources import (
        guarded_scan,
        landed_topic_scan,
        landed_topic_stream,
        snapshot_stream,
        topic_batch,
        topic_source,
    )
    from skytrail.streaming import ProgressLog, micro_batch_run

    trigger = "available_now" if getattr(args, "once", False) else getattr(args, "every", None)
    if args.command in ("ingest", "snapshots", "publish-snapshots"):
        spark.streams.addListener(ProgressLog())
    if args.command == "ingest":
        records = (topic_source(spark, args.kafka, args.topic, args.starting_offsets) if args.kafka
                   else landed_topic_stream(spark, args.landed))
        micro_batch_run(ingest.ingest_bronze(records, args.bronze, args.checkpoint, trigger,
                                             files_per_batch=args.files_per_batch))
    elif args.command == "snapshots":
        stream = snapshot_stream(spark, args.landed, fmt=args.format, time_field=args.time_field)
        micro_batch_run(ingest.snapshot_stream_to_bronze(stream, args.bronze, args.checkpoint, trigger))
    elif args.command == "publish-snapshots":
        stream = snapshot_stream(spark, args.landed, fmt=args.format, time_field=args.time_field)
        micro_batch_run(ingest.publish_snapshot_stream(stream, args.checkpoint, args.kafka, args.topic,
                                                       args.records, trigger))
    elif args.command == "backfill":
        records = topic_batch(spark, args.kafka, args.topic) if args.kafka else landed_topic_scan(spark, args.landed)
        print(ingest.backfill_bronze(records, args.bronze))
    elif args.command == "refresh":
        built, gold = layers.refresh_layers(spark, args.bronze, args.silver, args.gold)
        c = built.counts
        print(f"raw {c.raw_rows} kept {c.kept_rows} discarded {c.discarded_rows} gold {gold.count()}")
    elif args.command == "publish":
        props = {k: v for k, v in (("user", args.user), ("password", args.password), ("driver", args.driver)) if v}
        print(layers.publish_gold(spark, args.gold, args.url, args.table, props, args.partitions))
    elif args.command == "inspect":
        found = layers.inspect_bronze(spark, args.bronze, args.rows)
        print(f"Bronze rows: {found.rows}")
        found.newest.show(args.rows, truncate=False)
    elif args.command == "report":
        silver = guarded_scan(spark, args.silver, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA)
        if args.name == "all":
            for title, report in reports.all_reports(silver).items():
                print(title)
                ops.preview(report, args.rows).show(args.rows, truncate=False)
            return
        build = {
            "top_countries": reports.top_countries,
            "highest_observations": reports.highest_observations,
            "fastest_countries": reports.fastest_countries,
            "country_traffic": ops.country_traffic,
            "country_speed": ops.country_speed,
        }[args.name]
        ops.preview(build(silver), args.rows).show(args.rows, truncate=False)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("skytrail").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"skytrail-{args.command}").getOrCreate()
    try:
        run(args, spark)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
