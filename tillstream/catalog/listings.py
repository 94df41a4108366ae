"""Listings: the versions of each product in the product log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from tillstream.functions.payloads import parse_payloads, product_fields
from tillstream.functions.text import is_filled
from tillstream.operators.ranking import latest
from tillstream.operators.timeline import Timeline
from tillstream.sources.storage import materialize
from tillstream.sources.tables import LOG_ORDER

PRODUCT_ATTRIBUTES = ("name", "category", "price", "description")
PRODUCT_SCHEMA = "product_id string, name string, category string, price decimal(10,2), description string"


def parse_products(records: DataFrame) -> DataFrame:
    """Add ``readable``, ``product_id`` and the ``PRODUCT_ATTRIBUTES``; no row is dropped."""
    return parse_payloads(records, product_fields)


def listings(records: DataFrame) -> DataFrame:
    """Return parsed records that have a product ID, without deduplicating replays."""
    return parse_products(records).filter(is_filled("product_id"))


def current_listings(records: DataFrame) -> DataFrame:
    """Return the latest listing for each product, by log order."""
    return latest(listings(records), ["product_id"], LOG_ORDER)


def build_price_history(records: DataFrame) -> DataFrame:
    """Build each product's price history as numbered, contiguous validity periods (SCD Type 2)."""
    timeline = Timeline.by_time(["product_id"], LOG_ORDER)
    price = col("price")
    prices = (
        listings(records)
        .filter(price.isNotNull())
        .select("product_id", price, *LOG_ORDER)
    )
    with_previous_price = materialize(
        timeline.previous(prices.distinct(), old_price=price), "prices"
    )
    is_price_change = ~price.eqNullSafe(col("old_price"))
    periods = (
        timeline.running_sum(
            with_previous_price, period_no=is_price_change.cast("bigint")
        )
        .groupBy("product_id", "period_no", price)
        .agg(F.min("logged_at").alias("valid_from"), count("*").alias("listings"))
    )

    # Emit each period twice so its valid_from also becomes the previous period's valid_to.
    is_same_period = col("step") == 0
    return (
        periods.withColumn("step", explode(lit([0, 1])))
        .groupBy("product_id", (col("period_no") - col("step")).alias("period_no"))
        .agg(
            F.max(when(is_same_period, price)).alias("price"),
            F.max(when(is_same_period, col("valid_from"))).alias("valid_from"),
            F.max(when(~is_same_period, col("valid_from"))).alias("valid_to"),
            F.max(when(is_same_period, col("listings"))).alias("listings"),
        )
        .filter(col("period_no") > 0)
    )
