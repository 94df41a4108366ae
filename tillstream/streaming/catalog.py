"""Streaming product catalog updates and order enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.catalog.listings import (
    PRODUCT_ATTRIBUTES,
    PRODUCT_SCHEMA,
    current_listings,
)
from tillstream.functions.text import as_text, is_filled
from tillstream.operators.joins import LookupTable
from tillstream.orders.records import parse_orders
from tillstream.sources.storage import Location
from tillstream.sources.stored import KeyedTable
from tillstream.sources.tables import LOG_ORDER, RECORD_ID
from tillstream.sources.topics import Topic, build_message_columns
from tillstream.streaming.runner import StreamSettings

_ENRICHED_ORDER_SCHEMA = (
    "product_id string, quantity int, name string, category string, price decimal(10,2), "
    "status string"
)


class LiveCatalog:
    """Maintain the latest version of each product from a stream of screened product records.

    Versions are ranked by log order rather than arrival order, so a batch can be upserted without
    reading the table and a late record never overwrites a newer one.
    """

    def __init__(self, location: Location):
        schema = f"{PRODUCT_SCHEMA}, logged_at timestamp, partition_no bigint, offset_no bigint"
        self._table = KeyedTable(location, schema, ["product_id"], newest_by=LOG_ORDER)

    def read(self) -> DataFrame:
        updated_at = col("logged_at").alias("updated_at")
        return self._table.read().select("product_id", *PRODUCT_ATTRIBUTES, updated_at)

    def load(self, products: DataFrame, label: str | None = None) -> None:
        updates = current_listings(products).select(
            "product_id", *PRODUCT_ATTRIBUTES, *LOG_ORDER
        )
        self._table.upsert(updates, label)

    def start(self, products: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return settings.start(
            "live_catalog", products.select(*LOG_ORDER, "payload"), self.load
        )


def start_enrichment(
    orders: DataFrame, catalog: DataFrame, output_topic: Topic, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that enriches orders with product details and status from a screened catalog.

    The catalog is materialized and sized once. A small catalog is broadcast; with a large one, each
    batch distributes hot product keys across several tasks to mitigate join skew.
    """
    status = when(col("blocked"), "banned").otherwise("on_sale").alias("status")
    lookup = catalog.select("product_id", "name", "category", "price", status)
    lookup = LookupTable.store(lookup, "catalog")
    fields = ["product_id", "quantity", "name", "category", "price", "status"]

    def enrich_batch(batch: DataFrame, label: str) -> None:
        joined = lookup.join_to(batch, ["product_id"], "left").fillna(
            {"status": "unknown"}
        )
        message_cols = build_message_columns(
            to_json(struct(*fields)), col("product_id"), col("logged_at")
        )
        output_topic.append(joined.select(*RECORD_ID, *message_cols), label)

    parsed = parse_orders(orders).filter(is_filled("productId"))
    parsed = parsed.select(*LOG_ORDER, col("productId").alias("product_id"), "quantity")
    return settings.start("order_enrichment", parsed, enrich_batch)


def read_enriched_orders(records: DataFrame) -> DataFrame:
    """Parse the topic records written by ``start_enrichment`` into typed columns."""
    order = from_json(as_text("payload"), _ENRICHED_ORDER_SCHEMA).alias("order")
    return records.select(*RECORD_ID, order).select(*RECORD_ID, "order.*")
