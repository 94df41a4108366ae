"""Sales reports that join orders with the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    when,
)

from tillstream.functions.text import is_filled
from tillstream.functions.times import DAY, SECOND, ceil_timestamp, week_start
from tillstream.operators.ranking import latest, top_k
from tillstream.operators.timeline import Timeline
from tillstream.sources.storage import materialize
from tillstream.sources.tables import LOG_ORDER

MEASURES_SCHEMA = "product_id string, order_count bigint, units bigint"
_SALE_KEY = ["product_id", "ordered_at"]


def order_measures() -> list[Column]:
    """Return the aggregate expressions for ``order_count`` and ``units``."""
    return [count("*").alias("order_count"), F.sum("quantity").alias("units")]


def summed_measures() -> list[Column]:
    """Return the expressions that sum partial aggregates from ``order_measures``."""
    return [F.sum(name).alias(name) for name in ("order_count", "units")]


def compute_units_sold(orders: DataFrame) -> DataFrame:
    """Return the total ``units`` ordered per product."""
    return orders.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def aggregate_sales_per_second(orders: DataFrame) -> DataFrame:
    """Aggregate ``order_count`` and ``units`` by product and ``ordered_at`` (whole seconds)."""
    return materialize(orders.groupBy(*_SALE_KEY).agg(*order_measures()), "sales")


def with_listing_at_sale(
    sales: DataFrame, listings: DataFrame, *columns: str
) -> DataFrame:
    """As-of join distinct (product_id, ordered_at) rows to the listing in effect, if any.

    Only the latest listing in each second can match. Both sides therefore have at most one row per
    product and second, so one week of a product fits in a single task regardless of sales volume.
    """
    effective_listings = listings.withColumn(
        "ordered_at", ceil_timestamp("logged_at", SECOND)
    )
    versions = latest(effective_listings, _SALE_KEY, LOG_ORDER).select(
        *_SALE_KEY, *columns
    )
    timeline = Timeline.by_time(["product_id"], ["ordered_at"], 7 * DAY)
    return timeline.asof_join(sales, materialize(versions, "versions"), columns)


def with_order_prices(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the ``price`` at the time of the order and the exact ``amount``."""
    orders = materialize(orders, "orders")
    prices = with_listing_at_sale(
        orders.select(*_SALE_KEY).distinct(), listings, "price"
    )
    priced_orders = orders.join(prices, _SALE_KEY, "left")
    amount = (col("quantity") * col("price")).cast("decimal(21,2)")
    return priced_orders.select(*orders.columns, "price", amount.alias("amount"))


def compute_revenue_rollup(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up orders, units, products and revenue by category and week, by category and overall."""
    unpriced_count = when(col("price").isNull(), col("order_count")).otherwise(0)
    product_sales = (
        with_listing_at_sale(
            aggregate_sales_per_second(orders), listings, "category", "price"
        )
        .groupBy("category", week_start("ordered_at").alias("week_start"), "product_id")
        .agg(
            *summed_measures(),
            F.sum(unpriced_count).alias("unpriced"),
            F.sum(col("units") * col("price")).alias("revenue"),
        )
    )
    grain = when(grouping_id() == 0, "week").when(grouping_id() == 1, "category")
    rollup_df = product_sales.rollup("category", "week_start").agg(
        grain.otherwise("total").alias("grain"),
        *summed_measures(),
        count_distinct("product_id").alias("products"),
        F.sum("unpriced").alias("unpriced"),
        coalesce(F.sum("revenue"), lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    return rollup_df.select("grain", *rollup_df.drop("grain").columns)


def get_top_products(orders: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by units sold per week and current catalog category."""
    weekly_sales = (
        orders.groupBy(week_start("ordered_at").alias("week_start"), "product_id")
        .agg(F.sum("quantity").alias("units"))
        .filter(col("units") > 0)
        .join(catalog.filter(is_filled("category")), "product_id")
    )
    top_products = top_k(
        weekly_sales, ["week_start", "category"], [desc("units"), "product_id"], k
    )
    return top_products.select(
        "week_start", "category", "rank", "product_id", "name", "units"
    )


def reconcile_orders_with_listings(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify each product as never listed, never ordered, ordered before listing, or ok."""
    listing_times = listings.select("product_id", col("logged_at").alias("listed_at"))
    products = (
        orders.select("product_id", "quantity", "ordered_at")
        .unionByName(listing_times, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            count("quantity").alias("order_count"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
            F.min("listed_at").alias("first_listed_at"),
            F.min("ordered_at").alias("first_ordered_at"),
        )
    )
    status = (
        when(col("first_listed_at").isNull(), "never_listed")
        .when(col("first_ordered_at").isNull(), "never_ordered")
        .when(col("first_ordered_at") < col("first_listed_at"), "ordered_early")
        .otherwise("ok")
    )
    return products.select("product_id", status.alias("status"), *products.columns[1:])
