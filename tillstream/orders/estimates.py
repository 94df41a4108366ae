"""Approximate order metrics computed from fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    hll_union_agg,
    percentile_approx,
    when,
)

from tillstream.functions.sketches import estimate_distinct_count, build_distinct_sketch
from tillstream.functions.text import is_filled
from tillstream.functions.times import start_of_week, seconds_between, utc_date
from tillstream.orders.records import parse_orders

# The rank error of an estimated quantile is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_distinct_products(records: DataFrame) -> DataFrame:
    """Estimate distinct products ordered per day, per week and overall by merging daily sketches."""
    daily_sketches = (
        parse_orders(records)
        .filter(is_filled("productId"))
        .groupBy(utc_date("logged_at").alias("day"))
        .agg(
            count("*").alias("rows"), build_distinct_sketch("productId").alias("sketch")
        )
        .withColumn("week", start_of_week("day"))
    )
    grain = (
        when(grouping_id() == 0, "day")
        .when(grouping_id() == 1, "week")
        .otherwise("all")
    )
    rollup_df = daily_sketches.rollup("week", "day").agg(
        grain.alias("grain"),
        F.sum("rows").alias("row_count"),
        estimate_distinct_count(hll_union_agg("sketch")).alias("products"),
    )
    period_start = coalesce("day", "week").alias("period_start")
    return rollup_df.select("grain", period_start, "row_count", "products")


def estimate_delay_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate daily quantiles of the delay in seconds from order placement to topic arrival."""
    delay_seconds = seconds_between("ordered_at", "logged_at")
    quantiles = percentile_approx(
        delay_seconds, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    daily_stats = orders.groupBy(utc_date("logged_at").alias("log_date")).agg(
        count("*").alias("order_count"), quantiles.alias("quantiles")
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)
    ]
    return daily_stats.select("log_date", "order_count", *quantile_cols)
