"""Command-line jobs, meant for ``spark-submit`` (``python -m sentinela <job> ...``).

Jobs:
  batch-report   load, clean and audit incidents, write the ten exploratory reports
  monitor        decode the sensor topic and run the window and alert queries until one stops
  publish        encode sensor readings as keyed JSON messages and publish them

The Spark session comes from the submit configuration; set ``spark.checkpoint.dir``
to a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sentinela.plans.batch_report import run_incident_report
from sentinela.schemas import SENSOR_TOPIC
from sentinela.sources.incidents import read_incident_csv, read_incidents
from sentinela.sources.messages import publish_kafka, publish_message_files, stream_kafka, stream_message_files
from sentinela.sources.tables import read_table
from sentinela.streaming.decode import encode_events
from sentinela.streaming.jobs import run_monitor


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m sentinela", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    batch = jobs.add_parser("batch-report", help="incident batch reports")
    source = batch.add_mutually_exclusive_group(required=True)
    source.add_argument("--parquet", help="folder holding incident_reports.parquet")
    source.add_argument("--csv", nargs="+", help="CSV files or folders, one header layout per argument")
    batch.add_argument("--output", help="folder for audit, counts and reports (default: under the checkpoint dir)")

    monitor = jobs.add_parser("monitor", help="streaming windows and alerts")
    transport = monitor.add_mutually_exclusive_group(required=True)
    transport.add_argument("--servers", help="Kafka bootstrap servers")
    transport.add_argument("--files", help="folder of landed message files")
    monitor.add_argument("--topic", default=SENSOR_TOPIC)
    monitor.add_argument("--root", required=True, help="shared folder for checkpoints and outputs")
    monitor.add_argument("--min-partitions", type=int, help="split busy topic partitions over this many tasks")
    monitor.add_argument("--output-mode", choices=["complete", "update"], default="complete", help="update keeps state bounded on endless runs")
    monitor.add_argument("--timeout", type=float, help="stop all queries after this many seconds")

    publish = jobs.add_parser("publish", help="publish sensor readings")
    publish.add_argument("--input", required=True, help="folder holding sensor_readings.parquet")
    target = publish.add_mutually_exclusive_group(required=True)
    target.add_argument("--servers", help="Kafka bootstrap servers")
    target.add_argument("--out", help="message folder")
    publish.add_argument("--topic", default=SENSOR_TOPIC)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sentinela-{args.job}").getOrCreate()
    if args.job == "batch-report":
        raw = read_incidents(spark, args.parquet) if args.parquet else read_incident_csv(spark, args.csv)
        run_incident_report(spark, raw, args.output).show(100, truncate=False)
    elif args.job == "monitor":
        if args.servers:
            messages = stream_kafka(spark, args.servers, args.topic, min_partitions=args.min_partitions)
        else:
            messages = stream_message_files(spark, args.files)
        run_monitor(messages, args.root, args.timeout, output_mode=args.output_mode)
    elif args.job == "publish":
        messages = encode_events(read_table(spark, args.input, "sensor_readings"))
        if args.servers:
            publish_kafka(messages, args.servers, args.topic)
        else:
            publish_message_files(messages, args.out)


if __name__ == "__main__":
    main()
