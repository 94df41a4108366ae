"""Market basket and purchase sequence analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, try_divide

from tillstream.functions.times import utc_date
from tillstream.operators.graph import page_rank
from tillstream.operators.itemsets import Baskets
from tillstream.operators.timeline import Timeline
from tillstream.shoppers.calls import CALL_ORDER, get_purchases

PARTNERS_PER_PRODUCT = 10
MIN_SHARED_BASKETS = 2


def get_logged_in_purchases(calls: DataFrame) -> DataFrame:
    """Return purchases with a non-null login."""
    return get_purchases(calls).filter(col("login").isNotNull())


def build_daily_baskets(purchases: DataFrame) -> Baskets:
    """Build one basket of distinct purchased products per login and UTC day."""
    basket_id = concat_ws(" ", utc_date("called_at"), "login").alias("basket")
    return Baskets(
        purchases.select(basket_id, col("product_id").alias("item")).distinct()
    )


def find_co_purchased_products(baskets: Baskets) -> DataFrame:
    """Return the products most often purchased with each product, with each pair's ``lift``."""
    pairs = baskets.partners(MIN_SHARED_BASKETS, PARTNERS_PER_PRODUCT)
    lift_denominator = col("item_baskets").cast("double") * col("partner_baskets")
    return baskets.with_basket_counts(pairs).select(
        col("item").alias("product_id"),
        "rank",
        col("partner").alias("partner_id"),
        "together",
        (col("together") * float(baskets.count) / lift_denominator).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 3, max_size: int = 4
) -> DataFrame:
    """Return sets of ``products`` found in at least ``min_baskets`` baskets, with ``support``."""
    return baskets.frequent_sets(min_baskets, max_size).select(
        col("items").alias("products"),
        "baskets",
        try_divide("baskets", lit(baskets.count)).alias("support"),
    )


def compute_product_page_rank(purchases: DataFrame) -> DataFrame:
    """Compute product PageRank over transitions between consecutive purchases per login and day."""
    daily_purchases = purchases.select(
        "login", utc_date("called_at").alias("day"), *CALL_ORDER, "product_id"
    )
    timeline = Timeline.by_time(["login", "day"], CALL_ORDER)
    transitions = timeline.previous(daily_purchases, source=col("product_id"))
    edges = (
        transitions.filter(col("source") != col("product_id"))
        .groupBy("source", col("product_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "product_id")
