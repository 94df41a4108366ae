"""Order anomaly detection: suspected resends and demand spikes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_date, xxhash64

from tillstream.functions.times import to_micros, micros_between, utc_date
from tillstream.operators.joins import LookupTable
from tillstream.operators.timeline import Timeline
from tillstream.orders.records import parse_orders
from tillstream.sources.storage import materialize_with_metrics
from tillstream.sources.tables import LOG_ORDER, RECORD_ID


def find_suspected_resends(
    records: DataFrame, max_gap: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Return parseable records that repeat another record's exact payload within ``max_gap``."""
    # Duplicate payloads are rare; finding them by hash first keeps all other rows out of the sort.
    hashed_df = records.select(*LOG_ORDER, "payload", xxhash64("payload").alias("hash"))
    partitions_differ, offsets_differ = (
        F.min(name) != F.max(name) for name in RECORD_ID
    )
    payload_hashes = hashed_df.groupBy("hash").agg(
        (partitions_differ | offsets_differ).alias("repeated")
    )
    duplicate_hashes = LookupTable.store(
        payload_hashes.filter("repeated"), "repeated-payloads"
    )
    duplicates = (
        duplicate_hashes.join_to(hashed_df, ["hash"], "left_semi")
        .drop("hash")
        .distinct()
    )

    lagged_df = Timeline.by_time(["payload"], LOG_ORDER).previous(
        duplicates, earlier=struct(*LOG_ORDER)
    )
    resends = lagged_df.filter(
        micros_between("earlier.logged_at", "logged_at") <= to_micros(max_gap)
    )
    return (
        parse_orders(resends)
        .filter("readable")
        .select(
            *RECORD_ID,
            *(col("earlier")[name].alias(f"earlier_{name}") for name in RECORD_ID),
            col("productId").alias("product_id"),
            "quantity",
        )
    )


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Return ``order_count`` per product and UTC log date."""
    daily_groups = orders.groupBy("product_id", utc_date("logged_at").alias("log_date"))
    return daily_groups.agg(count("*").alias("order_count"))


def detect_demand_spikes(
    orders: DataFrame,
    baseline_days: int = 7,
    min_orders: int = 10,
    spike_factor: int = 5,
) -> DataFrame:
    """Return days when a product's order count reached ``spike_factor`` times its trailing mean."""
    epoch_day = unix_date("log_date")
    daily_counts, metrics = materialize_with_metrics(
        count_daily_orders(orders), "daily", first=F.min(epoch_day)
    )
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy(epoch_day)
        .rangeBetween(-baseline_days, -1)
    )
    order_count = col("order_count")
    baseline_total = col("earlier")
    return (
        daily_counts.withColumn(
            "earlier", coalesce(F.sum(order_count).over(baseline_window), lit(0))
        )
        .filter(
            (order_count >= min_orders)
            & (order_count * baseline_days >= baseline_total * spike_factor)
        )
        .filter(epoch_day - baseline_days >= lit(metrics["first"]))
        .select(
            "product_id",
            "log_date",
            order_count,
            (baseline_total / baseline_days).alias("baseline"),
        )
    )
