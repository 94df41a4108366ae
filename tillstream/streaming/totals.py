"""Running totals of ordered units per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillstream.orders.records import parse_orders
from tillstream.orders.totals import (
    TOTAL_SCHEMA,
    compute_product_totals,
    build_total_messages,
)
from tillstream.sources.tables import RECORD_ID
from tillstream.sources.topics import StartPosition, Topic
from tillstream.streaming.replays import without_replays
from tillstream.streaming.runner import StreamSettings

TOTALS_JOB = "order_stats"
EXACT_TOTAL_SCHEMA = f"{TOTAL_SCHEMA}, records bigint"


def start_totals(
    orders: DataFrame, stats_topic: Topic, settings: StreamSettings
) -> StreamingQuery:
    """Publish running totals for all products after each micro-batch with new order records."""
    return settings.start(
        TOTALS_JOB,
        build_total_messages(compute_product_totals(orders)),
        stats_topic.publish,
        "complete",
    )


def start_topic_totals(
    orders_topic: Topic,
    stats_topic: Topic,
    settings: StreamSettings,
    start_position: StartPosition = "latest",
) -> StreamingQuery:
    """Run ``start_totals`` on a topic. An existing checkpoint overrides ``start_position``."""
    return start_totals(
        orders_topic.stream(start_position, settings.checkpoints / TOTALS_JOB),
        stats_topic,
        settings,
    )


def start_deduplicated_totals(
    orders: DataFrame, stats_topic: Topic, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate order records and publish only the totals updated by each micro-batch."""
    quantities = parse_orders(orders).select(*RECORD_ID, "productId", "quantity")
    totals = (
        without_replays(quantities, settings.replay_horizon)
        .groupBy("productId")
        .agg(F.sum("quantity").alias("totalQuantity"), count("*").alias("records"))
    )
    return settings.start(
        "exact_order_stats", build_total_messages(totals), stats_topic.publish, "update"
    )
