"""Total ordered units per product.

Totals include every row: replayed records, negative quantities, and malformed payloads, which are
grouped under a null product ID.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct, to_json, when

from tillstream.functions.text import as_text
from tillstream.functions.times import week_start
from tillstream.orders.records import validate_orders, parse_orders
from tillstream.sources.storage import Location, write_date_partitions
from tillstream.sources.stored import KeyedTable
from tillstream.sources.tables import RECORD_ID
from tillstream.sources.topics import build_message_columns

TOTAL_SCHEMA = "productId string, totalQuantity bigint"


def compute_product_totals(
    records: DataFrame, *extra_group_columns: Column
) -> DataFrame:
    """Compute ``totalQuantity`` per ``productId`` from batch or streaming order records."""
    grouped = parse_orders(records).groupBy(*extra_group_columns, "productId")
    return grouped.agg(F.sum("quantity").alias("totalQuantity"))


def audit_product_totals(records: DataFrame) -> DataFrame:
    """Report the units from replays and incomplete orders for each product with an incorrect total.

    ``ordered_units`` is ``published_units`` minus ``replayed_units`` and ``incomplete_units``.
    """
    is_complete = col("reason").isNull().alias("is_complete")
    orders_with_quantity = validate_orders(records).filter(col("quantity").isNotNull())
    delivery_counts = orders_with_quantity.groupBy(
        *RECORD_ID, "product_id", "quantity", is_complete
    ).count()
    quantity = col("quantity")
    count = col("count")
    totals = delivery_counts.groupBy("product_id").agg(
        F.sum(quantity * count).alias("published_units"),
        F.sum(quantity * (count - 1)).alias("replayed_units"),
        F.sum(when(col("is_complete"), 0).otherwise(quantity)).alias(
            "incomplete_units"
        ),
        F.sum(when(col("is_complete"), quantity).otherwise(0)).alias("ordered_units"),
    )
    return totals.filter(col("published_units") != col("ordered_units"))


def build_total_messages(totals: DataFrame) -> DataFrame:
    """Serialize each row as a JSON message keyed by product ID, omitting null fields."""
    return totals.select(
        build_message_columns(to_json(struct(*totals.columns)), key=col("productId"))
    )


def parse_total_messages(records: DataFrame, schema: str = TOTAL_SCHEMA) -> DataFrame:
    """Deserialize messages produced by ``build_total_messages``."""
    return records.select(from_json(as_text("payload"), schema).alias("total")).select(
        "total.*"
    )


def totals_table(location: Location) -> KeyedTable:
    """Return the totals table that a backfill overwrites."""
    return KeyedTable(location, TOTAL_SCHEMA, ["productId"])


class TotalsIndex:
    """An index with one totals document per product, updated by weekly incremental loads."""

    def __init__(self, location: Location):
        schema = f"{TOTAL_SCHEMA}, revision bigint, last_week date"
        self._table = KeyedTable(location, schema, ["productId"])

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, records: DataFrame) -> None:
        """Load complete weeks of order records, oldest first, skipping weeks already applied."""
        weekly_totals = compute_product_totals(
            records, week_start("logged_at").alias("week")
        )
        for week, partition_dir in write_date_partitions(
            weekly_totals, col("week")
        ).items():
            self.apply(
                week,
                records.sparkSession.read.schema(TOTAL_SCHEMA).parquet(
                    partition_dir.path
                ),
            )

    def apply(self, week: date, totals: DataFrame) -> None:
        """Idempotently add one week of ``compute_product_totals`` output to the stored totals."""
        batch_label = f"week-{week}"
        if self._table.holds(batch_label):
            return
        incoming_df = totals.withColumns(
            {"revision": lit(1).cast("bigint"), "last_week": lit(week)}
        )
        existing_df = self._table.lookup(totals.select("productId"))
        combined_df = incoming_df.unionByName(existing_df)
        merged_df = combined_df.groupBy("productId").agg(
            F.sum("totalQuantity").alias("totalQuantity"),
            F.sum("revision").alias("revision"),
            F.max("last_week").alias("last_week"),
        )
        self._table.upsert(merged_df, batch_label)
