"""Read-only commands for predefined queries, topics and tables maintained by other commands."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from tillstream.catalog.uploads import catalog_table
from tillstream.cli.options import (
    Commands,
    write_or_show,
    list_options,
    create_version_reader,
    output_options,
    table_options,
    topic_options,
    create_topic_store,
)
from tillstream.cli.streams import CALL_TABLES, TOPIC_TABLES
from tillstream.orders.archive import OrderArchive
from tillstream.orders.totals import TotalsIndex, totals_table
from tillstream.plans import get_all_queries
from tillstream.screening.lists import BannedLists
from tillstream.sources.files import read_term_file
from tillstream.sources.storage import Location
from tillstream.sources.tables import LOG_ORDER
from tillstream.sources.topics import decode_key_and_value
from tillstream.streaming.alerts import AlertEvents
from tillstream.streaming.closed_hours import WatermarkedHourlyAggregator

STORED_TABLES = {
    **{kind: table_cls for kind, (table_cls, _) in TOPIC_TABLES.items()},
    **CALL_TABLES,
    "closed-hours": WatermarkedHourlyAggregator,
    "alerts": AlertEvents,
    "archive": OrderArchive,
    "backfill": totals_table,
    "weekly-totals": TotalsIndex,
    "merged-catalog": catalog_table,
}


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of raw tables."""
    write_or_show(get_all_queries()[args.name](spark, args.data), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current rows of a stored table."""
    write_or_show(STORED_TABLES[args.kind](Location(spark, args.table)).read(), args)


def show_topic(spark: SparkSession, args: Namespace) -> None:
    """Print or export the records of a topic as text, the newest first."""
    records = create_topic_store(spark, args).topic(args.name).read()
    write_or_show(
        records.select(*LOG_ORDER, *decode_key_and_value()).orderBy(
            *map(desc, LOG_ORDER)
        ),
        args,
    )


def show_terms(spark: SparkSession, args: Namespace) -> None:
    """List the terms that the screen would hold, and report versions that cannot be loaded."""
    if args.term_file:
        banned_lists = BannedLists(read_term_file(Location(spark, args.term_file)))
    else:
        banned_lists = BannedLists(create_version_reader(spark, args)())
    banned_lists.report_unloadable()
    write_or_show(banned_lists.held_words(), args)


def add_commands(commands: Commands) -> None:
    parser = commands.add("query", query, output_options)
    parser.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    parser.add_argument("--data", required=True, help="the folder of the raw tables")

    parser = commands.add("show", show, table_options, output_options)
    parser.add_argument("kind", choices=STORED_TABLES)

    parser = commands.add("topic", show_topic, topic_options, output_options)
    parser.add_argument("name")

    commands.add("terms", show_terms, list_options, output_options)
