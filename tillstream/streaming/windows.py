"""Aggregate orders per product over event-time windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import (
    DAY,
    HOUR,
    from_micros,
    period_start,
    shift_timestamp,
)
from tillstream.operators.ranking import top_k
from tillstream.orders.records import get_valid_order_rows
from tillstream.orders.sales import MEASURES_SCHEMA, order_measures, summed_measures
from tillstream.sources.storage import Location, materialize_with_metrics
from tillstream.sources.stored import KeyedTable
from tillstream.streaming.replays import without_replays
from tillstream.streaming.runner import StreamSettings


def _aggregate_by_period(
    records: DataFrame, length: timedelta, name: str, settings: StreamSettings
) -> DataFrame:
    """Aggregate deduplicated orders by period and product.

    There is no event-time watermark, so an order updates its period however late it arrives.
    """
    orders = get_valid_order_rows(records, "product_id", "quantity", "ordered_at")
    # Low-cardinality period starts compress far better in the shuffle than exact timestamps.
    orders = orders.withColumn(name, period_start("ordered_at", length)).drop(
        "ordered_at"
    )
    return (
        without_replays(orders, settings.replay_horizon)
        .groupBy(name, "product_id")
        .agg(*order_measures())
    )


class HourlyOrders:
    """Hourly order and unit counts per product, updated as late orders arrive."""

    def __init__(self, location: Location):
        schema = f"hour_start timestamp, {MEASURES_SCHEMA}"
        self._hours = KeyedTable(location, schema, ["hour_start", "product_id"])

    def read(self) -> DataFrame:
        return self._hours.read()

    def start(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        totals = _aggregate_by_period(records, HOUR, "hour_start", settings)
        return settings.start("hourly_orders", totals, self._hours.upsert, "update")


class TrendingProducts:
    """Top-k products by order count in each sliding window.

    State is kept per slide rather than per window, so an order updates one row instead of several.
    Each micro-batch re-ranks only the windows that contain a changed slide. Slides are partitioned
    by product before being exploded into their windows, so each is shuffled only once.
    """

    def __init__(
        self,
        location: Location,
        length: timedelta = DAY,
        slide: timedelta = 6 * HOUR,
        k: int = 10,
    ):
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        self._slides = KeyedTable(
            location / "slides",
            f"slide timestamp, {MEASURES_SCHEMA}",
            ["slide", "product_id"],
        )
        self._ranks = KeyedTable(
            location / "ranks",
            f"window_start timestamp, rank int, {MEASURES_SCHEMA}",
            ["window_start", "rank"],
        )
        self._slide = slide
        self._slides_per_window = length // slide
        self._k = k

    def read(self) -> DataFrame:
        return self._ranks.read()

    def start(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        totals = _aggregate_by_period(records, self._slide, "slide", settings)
        return settings.start("trending_products", totals, self._update, "update")

    def _steps(self, time_col: str, direction: int) -> Column:
        offsets = (direction * n * self._slide for n in range(self._slides_per_window))
        return explode(
            array(*(shift_timestamp(time_col, offset) for offset in offsets))
        )

    def _update(self, changed_slides: DataFrame, label: str) -> None:
        self._slides.upsert(changed_slides, label)
        if self._ranks.is_new():
            ranks = self._ranked(self._slides.read())
        else:
            ranks = self._in_changed_windows(self._slides.changed_by(label))
        self._ranks.upsert(ranks, label)

    def _ranked(self, slides: DataFrame) -> DataFrame:
        # Each task holds partial sums, totals and rankings, so use 3x the usual partition count.
        # There are no hot keys: each product has one row per slide, regardless of order volume.
        num_partitions = 3 * int(
            slides.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts = self._in_windows(slides.repartition(num_partitions, "product_id"))
        totals = counts.groupBy("window_start", "product_id").agg(*summed_measures())
        return top_k(
            totals, ["window_start"], [desc("order_count"), "product_id"], self._k
        )

    def _in_windows(self, slides: DataFrame) -> DataFrame:
        return slides.withColumn("window_start", self._steps("slide", -1))

    def _in_changed_windows(self, changed_slides: DataFrame) -> DataFrame:
        """Recompute the rankings for windows that contain a changed slide."""
        affected_windows = (
            self._in_windows(changed_slides).select("window_start").distinct()
        )
        affected_windows, metrics = materialize_with_metrics(
            affected_windows, "windows", first=F.min(unix_micros("window_start"))
        )
        required_slides = affected_windows.select(
            self._steps("window_start", 1).alias("slide")
        )
        is_recent = col("slide") >= from_micros(metrics["first"])
        slides = self._slides.read_part(
            lambda versions: versions.filter(is_recent).join(
                required_slides, "slide", "left_semi"
            )
        )
        return self._ranked(slides).join(affected_windows, "window_start", "left_semi")
