"""Batch load commands for stored tables."""

from __future__ import annotations

import json
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tillstream.catalog.uploads import catalog_table, find_invalid_lines, upsert_uploads
from tillstream.cli.options import (
    Commands,
    build_alert_rule,
    write_or_show,
    output_options,
    rule_options,
    table_options,
    topic_options,
    create_topic_store,
)
from tillstream.functions.times import start_of_day, week_start
from tillstream.logs import standby
from tillstream.monitoring.alerts import build_notifications
from tillstream.monitoring.samples import BROKER_EXPORT_RULE, ExportRule, export_beans
from tillstream.orders.archive import OrderArchive
from tillstream.orders.records import quarantine
from tillstream.orders.totals import TotalsIndex, compute_product_totals, totals_table
from tillstream.sources.files import read_line_files
from tillstream.sources.storage import Location
from tillstream.sources.tables import SCHEMAS
from tillstream.sources.topics import ORDERS, ParquetTopicStore


def _orders(spark: SparkSession, args: Namespace) -> DataFrame:
    return create_topic_store(spark, args).topic(ORDERS).read()


def archive(spark: SparkSession, args: Namespace) -> None:
    """Add to the order archive the orders that it lacks."""
    records = _orders(spark, args)
    if args.since:
        records = records.filter(col("logged_at") >= start_of_day(args.since))
    OrderArchive(Location(spark, args.table)).load(records)


def sort_out(spark: SparkSession, args: Namespace) -> None:
    """Write the usable orders to one new table and the others, with a reason, to another."""
    quarantine(
        _orders(spark, args),
        Location(spark, args.accepted),
        Location(spark, args.rejected),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace the totals table with the totals of the whole order history."""
    totals_table(Location(spark, args.table)).replace(
        compute_product_totals(_orders(spark, args))
    )


def load_weeks(spark: SparkSession, args: Namespace) -> None:
    """Merge the finished weeks that it lacks into the totals index."""
    is_complete_week = week_start("logged_at") < week_start(current_timestamp())
    TotalsIndex(Location(spark, args.table)).load(
        _orders(spark, args).filter(is_complete_week)
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """List the faulty lines of product files."""
    write_or_show(
        find_invalid_lines(read_line_files(Location(spark, args.input))), args
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge product files into a stored catalog and list what happened to each product."""
    catalog = catalog_table(Location(spark, args.table))
    write_or_show(
        upsert_uploads(catalog, read_line_files(Location(spark, args.input))), args
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Copy what a standby topic lacks, verify it, and save the new positions."""
    offsets_table = standby.get_offsets_table(Location(spark, args.positions))
    if args.commits and offsets_table.is_new():
        commits = spark.read.schema(SCHEMAS["consumer_commits"]).parquet(args.commits)
        offsets_table.replace(standby.get_committed_offsets(commits))
    source_records = create_topic_store(spark, args).topic(args.topic).read()
    standby_topic = ParquetTopicStore(Location(spark, args.standby)).topic(args.topic)
    standby.catch_up(source_records, standby_topic, offsets_table)


def export_metrics(spark: SparkSession, args: Namespace) -> None:
    """Turn the brokers' management values into metric samples."""
    labels = (
        dict(label.split("=", 1) for label in args.label or ())
        or BROKER_EXPORT_RULE.labels
    )
    bean_readings = spark.read.schema(SCHEMAS["bean_readings"]).parquet(args.readings)
    write_or_show(
        export_beans(bean_readings, ExportRule(args.pattern, args.name, labels)), args
    )


def notify(spark: SparkSession, args: Namespace) -> None:
    """List the notifications that a table of metric samples calls for. Nothing is sent."""
    samples = spark.read.schema(SCHEMAS["metric_samples"]).parquet(args.samples)
    rule_configs = (
        json.loads(Location(spark, args.rules).read_bytes()) if args.rules else [{}]
    )
    write_or_show(
        build_notifications(
            samples, [build_alert_rule(args, **config) for config in rule_configs]
        ),
        args,
    )


def add_commands(commands: Commands) -> None:
    files_help = "a file or folder with one product per line"

    parser = commands.add("archive", archive, topic_options, table_options)
    parser.add_argument(
        "--since", type=date.fromisoformat, help="skip what was logged earlier"
    )

    parser = commands.add("quarantine", sort_out, topic_options)
    parser.add_argument(
        "--accepted", required=True, help="the folder for the typed orders"
    )
    parser.add_argument(
        "--rejected", required=True, help="the folder for the faulty records"
    )

    commands.add("backfill", backfill, topic_options, table_options)
    commands.add("load-weeks", load_weeks, topic_options, table_options)

    parser = commands.add("validate", validate, output_options)
    parser.add_argument("input", help=files_help)

    parser = commands.add("merge", merge, table_options, output_options)
    parser.add_argument("input", help=files_help)

    parser = commands.add("catch-up", catch_up, topic_options)
    parser.add_argument("--topic", default=ORDERS)
    parser.add_argument("--standby", required=True, help="a folder of stored topics")
    parser.add_argument(
        "--positions", required=True, help="the folder of the saved positions"
    )
    parser.add_argument(
        "--commits", help="a table of consumer commits to take the first ones from"
    )

    parser = commands.add("export-metrics", export_metrics, output_options)
    parser.add_argument("readings", help="a table of bean readings")
    parser.add_argument("--pattern", default=BROKER_EXPORT_RULE.pattern)
    parser.add_argument(
        "--name", default=BROKER_EXPORT_RULE.name, help="$n is the pattern's n-th group"
    )
    parser.add_argument("--label", action="append", metavar="NAME=TEMPLATE")

    parser = commands.add("notify", notify, rule_options, output_options)
    parser.add_argument("samples", help="a table of metric samples")
    parser.add_argument(
        "--rules",
        help='a JSON list of rules, such as [{"alert_name": "Slow", "threshold": 20}]',
    )
