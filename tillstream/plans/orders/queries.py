"""Queries for totals, storage, sales reports and demand models over the order log."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.catalog.listings import current_listings, listings
from tillstream.functions.times import start_of_day, week_start
from tillstream.orders import anomalies, estimates, sales
from tillstream.orders.archive import OrderArchive
from tillstream.orders.demand import forecast_demand, segment_by_time_of_day
from tillstream.orders.records import complete_orders, parse_orders, quarantine
from tillstream.orders.totals import (
    TOTAL_SCHEMA,
    TotalsIndex,
    compute_product_totals,
    parse_total_messages,
    audit_product_totals,
    totals_table,
)
from tillstream.plans.workspace import Workspace
from tillstream.screening.screen import screen_catalog
from tillstream.sources.storage import write_date_partitions
from tillstream.sources.tables import (
    RECORD_ID,
    RECORD_SCHEMA,
    create_empty_df,
    read_table,
)
from tillstream.sources.topics import (
    ORDER_STATS,
    ORDERS,
    ORDERS_ENRICHED,
    decode_key_and_value,
)
from tillstream.streaming.catalog import read_enriched_orders, start_enrichment
from tillstream.streaming.closed_hours import WatermarkedHourlyAggregator
from tillstream.streaming.heavy_hitters import HeavyHitters
from tillstream.streaming.runner import await_queries, run_jobs, stopping
from tillstream.streaming.totals import (
    EXACT_TOTAL_SCHEMA,
    start_deduplicated_totals,
    start_topic_totals,
    start_totals,
)
from tillstream.streaming.uploads import start_client_call_ingest
from tillstream.streaming.windows import HourlyOrders, TrendingProducts

_SALE_COLUMNS = ("product_id", "quantity", "ordered_at")
_ZERO_INTERVAL = "0 seconds"


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return complete_orders(read_table(spark, data_dir, "order_log"), *columns)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings(read_table(spark, data_dir, "product_log"))


def order_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three fields of each order payload; malformed payloads yield nulls."""
    orders = parse_orders(read_table(spark, data_dir, "order_log"))
    return orders.select(*RECORD_ID, "productId", "quantity", "timestamp")


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid orders to a typed table; quarantine and return invalid ones with a reason."""
    workspace = Workspace(spark, data_dir)
    return quarantine(
        workspace.table("order_log"),
        workspace.folder / "accepted",
        workspace.folder / "quarantine",
    )


def order_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order archive after two loads that overlap by one week."""
    workspace = Workspace(spark, data_dir)
    records = workspace.table("order_log")
    logged_at = col("logged_at")
    archive = OrderArchive(workspace.folder / "archive")
    archive.load(records.filter(logged_at < start_of_day(date(2025, 4, 7))))
    archive.load(records.filter(logged_at >= start_of_day(date(2025, 3, 31))))
    return archive.read()


def order_totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute units per product over the full history and overwrite the totals table."""
    workspace = Workspace(spark, data_dir)
    table = totals_table(workspace.folder / "totals")
    table.replace(compute_product_totals(workspace.table("order_log")))
    return table.read()


def order_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each published total comes from replays and incomplete orders."""
    return audit_product_totals(read_table(spark, data_dir, "order_log"))


def order_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals index after weekly upserts, each updating only that week's products."""
    workspace = Workspace(spark, data_dir)
    index = TotalsIndex(workspace.folder / "totals")
    index.load(workspace.table("order_log"))
    return index.read()


def order_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published snapshot of the running totals, as key and JSON value."""
    workspace = Workspace(spark, data_dir)
    stats_topic = workspace.topics.topic(ORDER_STATS)
    await_queries(
        start_totals(workspace.stream("order_log"), stats_topic, workspace.settings)
    )
    return stats_topic.last_write().select(decode_key_and_value())


def order_totals_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log one week at a time and return every snapshot of the running totals."""
    workspace = Workspace(spark, data_dir)
    weekly_partitions = write_date_partitions(
        workspace.table("order_log"), week_start("logged_at")
    )
    input_dir = workspace.folder / "inbox"
    stats_topic = workspace.topics.topic(ORDER_STATS)
    input_stream = spark.readStream.schema(RECORD_SCHEMA).parquet(
        (input_dir / "*").path
    )
    query = start_totals(
        input_stream, stats_topic, replace(workspace.settings, interval=_ZERO_INTERVAL)
    )
    with stopping(query):
        for week, partition_dir in weekly_partitions.items():
            partition_dir.move_to(input_dir / str(week))
            query.processAllAvailable()
    snapshots = (
        parse_total_messages(messages).select(lit(week).alias("week_start"), "*")
        for week, messages in zip(weekly_partitions, stats_topic.writes(), strict=True)
    )
    return reduce(
        DataFrame.union,
        snapshots,
        create_empty_df(spark, f"week_start date, {TOTAL_SCHEMA}"),
    )


def order_totals_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the totals at the latest offsets on 17 March, stop on 7 April, then resume."""
    workspace = Workspace(spark, data_dir)
    orders_topic = workspace.topics.topic(ORDERS)
    stats_topic = workspace.topics.topic(ORDER_STATS)
    records = workspace.table("order_log")
    is_after_start, is_after_stop = (
        col("logged_at") >= start_of_day(day)
        for day in (date(2025, 3, 17), date(2025, 4, 7))
    )
    orders_topic.append(records.filter(~is_after_start))
    query = start_topic_totals(
        orders_topic, stats_topic, replace(workspace.settings, interval=_ZERO_INTERVAL)
    )
    with stopping(query):
        orders_topic.append(records.filter(is_after_start & ~is_after_stop))
        query.processAllAvailable()
    orders_topic.append(records.filter(is_after_stop))
    await_queries(start_topic_totals(orders_topic, stats_topic, workspace.settings))
    return parse_total_messages(stats_topic.last_write())


def order_totals_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published total per product from the deduplicated order stream."""
    workspace = Workspace(spark, data_dir)
    stats_topic = workspace.topics.topic(ORDER_STATS)
    await_queries(
        start_deduplicated_totals(
            workspace.stream("order_log"), stats_topic, workspace.settings
        )
    )
    return parse_total_messages(stats_topic.last_per_key(), EXACT_TOTAL_SCHEMA)


def order_calls_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest client order commands into the orders topic and return the published totals."""
    workspace = Workspace(spark, data_dir)
    orders_topic = workspace.topics.topic(ORDERS)
    stats_topic = workspace.topics.topic(ORDER_STATS)
    await_queries(
        start_client_call_ingest(
            workspace.stream("client_calls"), workspace.topics, workspace.settings
        )
    )
    await_queries(
        start_topic_totals(orders_topic, stats_topic, workspace.settings, "earliest")
    )
    return parse_total_messages(stats_topic.last_write())


def order_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and units by product and event-time hour, without dropping late orders."""
    workspace = Workspace(spark, data_dir)
    hourly_orders = HourlyOrders(workspace.folder / "hours")
    await_queries(
        hourly_orders.start(workspace.stream("order_log"), workspace.settings)
    )
    return hourly_orders.read()


def order_trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered products per 24-hour window, sliding every six hours."""
    workspace = Workspace(spark, data_dir)
    trending = TrendingProducts(workspace.folder / "trending")
    await_queries(trending.start(workspace.stream("order_log"), workspace.settings))
    return trending.read()


def order_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final product totals per hourly window, emitted two hours after the window ends."""
    workspace = Workspace(spark, data_dir)
    aggregator = WatermarkedHourlyAggregator(workspace.folder / "hours")
    # The input files are not ordered by time, so no window may close until all have been read.
    run_jobs(
        aggregator.start(
            workspace.stream("order_log", in_one_batch=True), workspace.settings
        )
    )
    return aggregator.read()


def order_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed order with its product's current catalog entry and screening status."""
    workspace = Workspace(spark, data_dir)
    enriched_topic = workspace.topics.topic(ORDERS_ENRICHED)
    catalog = screen_catalog(workspace.table("product_log"), workspace.banned.newest)
    await_queries(
        start_enrichment(
            workspace.stream("order_log"), catalog, enriched_topic, workspace.settings
        )
    )
    return read_enriched_orders(enriched_topic.read())


def order_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of the order stream, using bounded state."""
    workspace = Workspace(spark, data_dir)
    heavy_hitters = HeavyHitters(workspace.folder / "summary")
    await_queries(
        heavy_hitters.start(workspace.stream("order_log"), workspace.settings)
    )
    return heavy_hitters.read()


def order_resend_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payload exactly duplicates one logged in the previous ten seconds."""
    return anomalies.find_suspected_resends(read_table(spark, data_dir, "order_log"))


def order_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a product's order count reached five times its prior week's daily mean."""
    return anomalies.detect_demand_spikes(
        _orders(spark, data_dir, "product_id", "logged_at")
    )


def order_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order with an as-of join to the listing in effect at order time."""
    orders = _orders(spark, data_dir, "product_id", "ordered_at", "quantity")
    return sales.with_order_prices(orders, _read_listings(spark, data_dir))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, units and revenue by category and week, with subtotals."""
    return sales.compute_revenue_rollup(
        _orders(spark, data_dir, *_SALE_COLUMNS), _read_listings(spark, data_dir)
    )


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per week and category."""
    catalog = current_listings(read_table(spark, data_dir, "product_log"))
    return sales.get_top_products(_orders(spark, data_dir, *_SALE_COLUMNS), catalog)


def catalog_order_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products that were never listed, never ordered, or ordered before first being listed."""
    return sales.reconcile_orders_with_listings(
        _orders(spark, data_dir, *_SALE_COLUMNS), _read_listings(spark, data_dir)
    )


def distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products ordered per day, per week and overall."""
    return estimates.estimate_distinct_products(
        read_table(spark, data_dir, "order_log")
    )


def order_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the delay between order time and ingestion into the topic."""
    return estimates.estimate_delay_quantiles(
        _orders(spark, data_dir, "ordered_at", "logged_at")
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders of regular products for the week of 21 April."""
    daily_counts = anomalies.count_daily_orders(
        _orders(spark, data_dir, "product_id", "logged_at")
    )
    return forecast_demand(daily_counts, date(2025, 4, 21))


def product_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by the time of day they are ordered."""
    return segment_by_time_of_day(_orders(spark, data_dir, "product_id", "ordered_at"))
