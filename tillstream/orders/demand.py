"""Demand forecasting and time-of-day product segmentation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    transform,
)

from tillstream.functions.times import HOUR, period_no
from tillstream.sources.storage import materialize, materialize_with_metrics

# Half-life of the exponential weights used to estimate a product's demand level.
_HALF_LIFE_DAYS = 14
# A daily count above this multiple of (the product's median + 1) is treated as a flash sale.
_SPIKE_FACTOR = 3
# About half of all k-means runs converge with two true clusters merged under one centroid.
_KMEANS_RESTARTS = 5


def forecast_demand(
    daily_counts: DataFrame,
    start_date: date,
    horizon_days: int = 7,
    min_orders: int = 20,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` daily orders from ``start_date``, fitted on earlier days.

    The expected count is the product's exponentially weighted demand level, with flash sales
    capped, times the shop-wide weekday seasonality. The forecast is the median of a Poisson
    distribution with that mean, which minimizes the absolute error.
    """
    daily_counts = materialize(daily_counts, "daily")
    age_days = datediff(lit(start_date), "log_date")
    order_count = col("order_count")
    history = daily_counts.filter(age_days > 0)
    seasonality = lit(_compute_weekday_seasonality(history))[F.weekday("log_date")]

    product_window = Window.partitionBy("product_id")
    history_days = greatest(F.max(age_days).over(product_window), lit(7))
    spike_cap = _SPIKE_FACTOR * (median(order_count).over(product_window) + 1)
    history_with_stats = history.withColumns(
        {
            "orders": F.sum(order_count).over(product_window),
            "span": history_days,
            "ceiling": spike_cap,
        }
    )
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    weighted_count = (
        least(order_count, "ceiling") / seasonality * F.pow(decay, age_days - 1)
    )
    total_weight = (1 - F.pow(decay, F.max("span"))) / (1 - decay)
    demand_levels = (
        history_with_stats.filter(col("orders") >= min_orders)
        .groupBy("product_id")
        .agg((F.sum(weighted_count) / total_weight).alias("level"))
    )

    forecast_dates = lit([start_date + timedelta(days=n) for n in range(horizon_days)])
    poisson_median = floor(col("level") * seasonality + 1 / 3).cast("double")
    return (
        demand_levels.withColumn("log_date", explode(forecast_dates))
        .join(daily_counts.filter(age_days <= 0), ["product_id", "log_date"], "left")
        .select(
            "product_id",
            "log_date",
            coalesce(order_count, lit(0)).alias("actual"),
            poisson_median.alias("forecast"),
        )
    )


def _compute_weekday_seasonality(daily_counts: DataFrame) -> list[float]:
    """Return Monday-to-Sunday seasonal factors relative to the average day, across all products."""
    daily_totals = daily_counts.groupBy("log_date").agg(
        F.sum("order_count").alias("orders")
    )
    weekday_medians = dict(
        daily_totals.groupBy(F.weekday("log_date")).agg(median("orders")).collect()
    )
    mean = (
        sum(weekday_medians.values()) / len(weekday_medians) if weekday_medians else 1.0
    )
    return [weekday_medians.get(weekday, mean) / mean for weekday in range(7)]


def segment_by_time_of_day(
    orders: DataFrame, num_segments: int = 4, min_orders: int = 30
) -> DataFrame:
    """Cluster products with at least ``min_orders`` orders by their hourly order distribution."""
    hour = period_no("ordered_at", HOUR) % 24
    hourly_counts = array(*(count_if(hour == n) for n in range(24)))
    profiles = orders.groupBy("product_id").agg(
        F.count("*").alias("order_count"), hourly_counts.alias("by_hour")
    )
    hourly_shares = transform("by_hour", lambda count: count / col("order_count"))
    profiles = profiles.filter(col("order_count") >= min_orders).withColumn(
        "shares", hourly_shares
    )
    profiles, metrics = materialize_with_metrics(
        profiles, "profiles", differ=F.min("shares") != F.max("shares")
    )
    # Spark's k-means fails unless there are at least two distinct points.
    if metrics["differ"]:
        profiles = profiles.withColumn("features", array_to_vector("shares"))
        profiles = _fit_best_kmeans(profiles, num_segments).transform(profiles)
    else:
        profiles = profiles.withColumn("segment", lit(0))
    peak_hour = (array_position("by_hour", array_max("by_hour")) - 1).cast("int")
    return profiles.select(
        "product_id", "order_count", peak_hour.alias("peak_hour"), "segment"
    )


def _fit_best_kmeans(profiles: DataFrame, num_segments: int) -> KMeansModel:
    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(profiles)

    with ThreadPoolExecutor(_KMEANS_RESTARTS) as pool:
        models = pool.map(fit, range(_KMEANS_RESTARTS))
        return min(models, key=lambda model: model.summary.trainingCost)
