"""Streaming job commands. Jobs stop on SIGINT or SIGTERM and resume from their checkpoints."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Iterable, Iterator
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.cli.options import (
    Commands,
    build_alert_rule,
    index_options,
    list_options,
    create_version_reader,
    rule_options,
    standby_options,
    create_standby_store,
    stream_options,
    build_stream_settings,
    table_options,
    topic_options,
    create_topic_store,
)
from tillstream.screening.lists import BannedLists
from tillstream.screening.screen import screen_catalog
from tillstream.sources.storage import Location
from tillstream.sources.tables import SCHEMAS, stream_files
from tillstream.sources.topics import (
    ORDER_STATS,
    ORDERS,
    ORDERS_ENRICHED,
    PRODUCTS,
    PRODUCTS_RAW,
    RECOMMENDATIONS,
)
from tillstream.streaming.alerts import AlertEvents
from tillstream.streaming.catalog import LiveCatalog, start_enrichment
from tillstream.streaming.closed_hours import (
    DEFAULT_GRACE_PERIOD,
    WatermarkedHourlyAggregator,
)
from tillstream.streaming.heavy_hitters import HeavyHitters
from tillstream.streaming.indexing import DocumentIndexes, ProductNameIndex
from tillstream.streaming.mirror import DEFAULT_WHITELIST, TopicMirror
from tillstream.streaming.runner import run_jobs, stop_requests
from tillstream.streaming.screening import start_reloading_screening, start_screening
from tillstream.streaming.shop import ShopPipeline
from tillstream.streaming.shoppers import (
    RequestThrottle,
    SearchAttribution,
    ShoppingSessions,
)
from tillstream.streaming.totals import start_deduplicated_totals, start_topic_totals
from tillstream.streaming.uploads import start_client_call_ingest, start_file_ingest
from tillstream.streaming.windows import HourlyOrders, TrendingProducts

# Tables maintained from a topic (paired with their default source topic) or from client calls.
TOPIC_TABLES = {
    "hourly-orders": (HourlyOrders, ORDERS),
    "trending": (TrendingProducts, ORDERS),
    "heavy-hitters": (HeavyHitters, ORDERS),
    "catalog": (LiveCatalog, PRODUCTS),
    "postings": (ProductNameIndex, PRODUCTS),
    "throttle": (RequestThrottle, RECOMMENDATIONS),
}
CALL_TABLES = {"sessions": ShoppingSessions, "attribution": SearchAttribution}


def _run(jobs: Iterable[StreamingQuery]) -> None:
    with stop_requests() as stop_event:
        run_jobs(jobs, stop_event)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Send the lines of every product file that is moved into a folder to a topic."""
    output_topic = create_topic_store(spark, args).topic(args.output_topic)
    _run(
        [
            start_file_ingest(
                Location(spark, args.inbox),
                output_topic,
                build_stream_settings(spark, args),
            )
        ]
    )


def screen(spark: SparkSession, args: Namespace) -> None:
    """Pass raw products on unless a banned term hits them."""
    topics = create_topic_store(spark, args)
    settings = build_stream_settings(spark, args)
    raw_products = topics.topic(args.input_topic).stream()
    output_topic = topics.topic(args.output_topic)
    read_versions = create_version_reader(spark, args)
    if args.no_reload:
        job = start_screening(
            raw_products, output_topic, BannedLists(read_versions()), settings
        )
    else:
        job = start_reloading_screening(
            raw_products, output_topic, read_versions, settings, bool(args.list_table)
        )
    _run([job])


def totals(spark: SparkSession, args: Namespace) -> None:
    """Keep the ordered units per product and publish them after every batch."""
    topics = create_topic_store(spark, args)
    settings = build_stream_settings(spark, args)
    orders_topic = topics.topic(args.input_topic)
    stats_topic = topics.topic(args.output_topic)
    if args.exact:
        job = start_deduplicated_totals(orders_topic.stream(), stats_topic, settings)
    else:
        job = start_topic_totals(orders_topic, stats_topic, settings, args.start)
    _run([job])


def index(spark: SparkSession, args: Namespace) -> None:
    """Load topics into one document index each, and product names into the searched index."""
    topics = create_topic_store(spark, args)
    settings = build_stream_settings(spark, args)
    topic_names = args.input_topics.split(",")
    indexes = DocumentIndexes(Location(spark, args.indexes))

    def start_jobs() -> Iterator[StreamingQuery]:
        yield indexes.start(
            [topics.topic(name).stream() for name in topic_names], settings
        )
        if PRODUCTS in topic_names:
            yield indexes.start_product_names(topics.topic(PRODUCTS).stream(), settings)

    _run(start_jobs())


def mirror(spark: SparkSession, args: Namespace) -> None:
    """Copy the whitelisted topics, including those that appear later, to a standby store."""
    source = create_topic_store(spark, args)
    target = create_standby_store(spark, args)
    with stop_requests() as stop_event:
        TopicMirror(
            source, target, args.whitelist, build_stream_settings(spark, args)
        ).run(stop_event)


def shop(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, screen, totals, indexing and mirror together. Each input file is sent once."""
    topics = create_topic_store(spark, args)
    settings = build_stream_settings(spark, args)
    indexes = DocumentIndexes(Location(spark, args.indexes))
    pipeline = ShopPipeline(
        topics,
        create_standby_store(spark, args),
        indexes,
        create_version_reader(spark, args),
        settings,
    )

    def start_ingest_jobs() -> Iterator[StreamingQuery]:
        if args.catalog:
            catalog_path = Location(spark, args.catalog)
            yield start_file_ingest(
                catalog_path,
                topics.topic(PRODUCTS_RAW),
                settings.for_input(catalog_path),
            )
        if args.calls:
            calls = stream_files(spark, args.calls, SCHEMAS["client_calls"])
            yield start_client_call_ingest(
                calls, topics, settings.for_input(Location(spark, args.calls))
            )

    def start_jobs() -> Iterator[StreamingQuery]:
        yield from pipeline.start(start_ingest_jobs())
        yield indexes.start_product_names(topics.topic(PRODUCTS).stream(), settings)

    _run(start_jobs())


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Pass on each order with its product's entry in the catalog as it is at the start."""
    topics = create_topic_store(spark, args)
    settings = build_stream_settings(spark, args)
    banned_lists = BannedLists(create_version_reader(spark, args)())
    catalog = screen_catalog(topics.topic(PRODUCTS_RAW).read(), banned_lists.newest)
    orders = topics.topic(ORDERS).stream()
    output_topic = topics.topic(args.output_topic)
    _run([start_enrichment(orders, catalog, output_topic, settings)])


def follow_topic(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date from a topic."""
    table_cls, default_topic = TOPIC_TABLES[args.kind]
    records = (
        create_topic_store(spark, args)
        .topic(args.input_topic or default_topic)
        .stream()
    )
    _run(
        [
            table_cls(Location(spark, args.table)).start(
                records, build_stream_settings(spark, args)
            )
        ]
    )


def follow_calls(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date from a folder of client calls."""
    calls = spark.readStream.schema(SCHEMAS["client_calls"]).parquet(args.calls)
    table = CALL_TABLES[args.kind](Location(spark, args.table))
    _run([table.start(calls, build_stream_settings(spark, args))])


def close_hours(spark: SparkSession, args: Namespace) -> None:
    """Publish each hour's product totals for good once its grace period is over."""
    aggregator = WatermarkedHourlyAggregator(
        Location(spark, args.table), timedelta(seconds=args.grace_seconds)
    )
    orders = create_topic_store(spark, args).topic(ORDERS).stream()
    _run(aggregator.start(orders, build_stream_settings(spark, args)))


def alerts(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of metric samples and keep a table of alert events."""
    samples = spark.readStream.schema(SCHEMAS["metric_samples"]).parquet(args.samples)
    events = AlertEvents(Location(spark, args.table), build_alert_rule(args))
    _run([events.start(samples, build_stream_settings(spark, args))])


def add_commands(commands: Commands) -> None:
    common_options = (topic_options, stream_options)
    input_dir_help = "a folder that receives Parquet files"

    parser = commands.add("watch", watch, *common_options)
    parser.add_argument("inbox", help="a folder that receives product files")
    parser.add_argument("--output-topic", default=PRODUCTS_RAW)

    parser = commands.add("screen", screen, *common_options, list_options)
    parser.add_argument("--input-topic", default=PRODUCTS_RAW)
    parser.add_argument("--output-topic", default=PRODUCTS)
    parser.add_argument(
        "--no-reload", action="store_true", help="read the list only at start"
    )

    parser = commands.add("totals", totals, *common_options)
    parser.add_argument("--input-topic", default=ORDERS)
    parser.add_argument("--output-topic", default=ORDER_STATS)
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument("--start", choices=["latest", "earliest"], default="latest")
    mode_group.add_argument(
        "--exact",
        action="store_true",
        help="count every record once and publish only changes",
    )

    parser = commands.add("index", index, *common_options, index_options)
    parser.add_argument("--input-topics", default=f"{PRODUCTS},{ORDERS}")

    parser = commands.add("mirror", mirror, *common_options, standby_options)
    parser.add_argument(
        "--whitelist", default=DEFAULT_WHITELIST, help="comma-separated patterns"
    )

    parser = commands.add(
        "shop", shop, *common_options, list_options, standby_options, index_options
    )
    parser.add_argument(
        "--catalog", help="a product file, or a folder that receives them"
    )
    parser.add_argument("--calls", help="a table of client calls, which may gain files")

    parser = commands.add("enrich", enrich, *common_options, list_options)
    parser.add_argument("--output-topic", default=ORDERS_ENRICHED)

    parser = commands.add("follow-topic", follow_topic, *common_options, table_options)
    parser.add_argument("kind", choices=TOPIC_TABLES)
    parser.add_argument("--input-topic", help="instead of the usual one")

    parser = commands.add("follow-calls", follow_calls, stream_options, table_options)
    parser.add_argument("kind", choices=CALL_TABLES)
    parser.add_argument("--calls", required=True, help=input_dir_help)

    parser = commands.add("close-hours", close_hours, *common_options, table_options)
    # Size-limited backlog batches are not in event-time order and would close windows too early.
    parser.set_defaults(max_batch=0)
    parser.add_argument(
        "--grace-seconds", type=float, default=DEFAULT_GRACE_PERIOD.total_seconds()
    )

    parser = commands.add("alerts", alerts, stream_options, table_options, rule_options)
    parser.add_argument("--samples", required=True, help=input_dir_help)
