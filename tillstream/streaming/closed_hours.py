"""Hourly totals per product, emitted once when the window closes and never updated."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    desc,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import (
    HOUR,
    MINUTE,
    from_micros,
    interval,
    period_start,
    shift_timestamp,
)
from tillstream.orders.records import ORDER_SCHEMA, get_valid_order_rows
from tillstream.orders.sales import MEASURES_SCHEMA, order_measures
from tillstream.sources.storage import Location, materialize
from tillstream.sources.stored import AppendTable
from tillstream.sources.tables import RECORD_ID, create_local_df
from tillstream.streaming.replays import deduplicate_within_arrow_batches
from tillstream.streaming.runner import StreamSettings

DEFAULT_GRACE_PERIOD = 2 * HOUR
# How far event time may be ahead of log time, and log time ahead of processing time.
CLOCK_SKEW_TOLERANCE = 10 * MINUTE
DEFAULT_CLOCK_QUORUM = 3

_HELD = "held"
_CLOCK_SCHEMA = "now bigint, witnesses array<array<bigint>>"


class WatermarkedHourlyAggregator:
    """Validate order timestamps, then aggregate by hour. A window closes ``grace`` after its end.

    A watermark alone drops late orders silently, and a single far-future order closes every window.
    A validation stage therefore first quarantines orders with a ``reason``: 'late' (logged after
    the window closed), 'ahead' (future-dated) or 'after_close' (delivered after the window closed).
    The watermark then evicts the state of closed windows without dropping any orders.

    Producers set the log timestamps, so the validation stage's stream time advances only to the
    minimum timestamp of the last ``witnesses`` accepted orders. Accepted orders ahead of stream
    time are buffered until it catches up, so they cannot advance the watermark either.
    """

    def __init__(
        self,
        location: Location,
        grace: timedelta = DEFAULT_GRACE_PERIOD,
        witnesses: int = DEFAULT_CLOCK_QUORUM,
    ):
        self._orders = AppendTable(
            location / "orders", f"{ORDER_SCHEMA}, reason string"
        )
        self._clock = AppendTable(location / "clock", _CLOCK_SCHEMA)
        self._totals = AppendTable(
            location / "totals", f"hour_start timestamp, {MEASURES_SCHEMA}"
        )
        self._grace, self._witnesses = grace, witnesses

    def read(self) -> DataFrame:
        """Return the totals for closed hourly windows."""
        return self._totals.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined orders, excluding late replays of accepted orders."""
        orders = self._orders.read()
        is_rejected = coalesce(col("reason") != _HELD, lit(False))
        accepted = orders.filter(~is_rejected)
        rejected = orders.filter(is_rejected).distinct()
        return rejected.join(accepted, list(RECORD_ID), "left_anti")

    def start(
        self, records: DataFrame, settings: StreamSettings
    ) -> Iterator[StreamingQuery]:
        """Start the validation query, then the aggregation query, as the iterator is consumed."""
        orders = deduplicate_within_arrow_batches(get_valid_order_rows(records))
        validation_query = settings.start("hour_gate", orders, self._admit)
        yield validation_query
        settings.let_finish(validation_query)
        yield settings.start("closed_hours", self._hour_totals(), self._totals.append)

    def _admit(self, orders: DataFrame, label: str) -> None:
        if self._clock.holds(label):
            return
        stream_time, quorum_records = self._clock.read_last().first() or (None, [])
        closes_at = shift_timestamp(
            period_start("ordered_at", HOUR), HOUR + self._grace
        )
        reason = (
            when(
                col("logged_at")
                > shift_timestamp(current_timestamp(), CLOCK_SKEW_TOLERANCE),
                "ahead",
            )
            .when(closes_at <= col("logged_at"), "late")
            .when(
                col("ordered_at") > shift_timestamp("logged_at", CLOCK_SKEW_TOLERANCE),
                "ahead",
            )
            .when(closes_at <= from_micros(stream_time), "after_close")
        )
        classified = materialize(orders.withColumn("reason", reason), "judged-orders")
        is_accepted = col("reason").isNull()
        quorum_records = self._latest_witnesses(
            classified.filter(is_accepted), quorum_records
        )
        if len(quorum_records) == self._witnesses:
            quorum_time = min(quorum_records)[0]
            stream_time = (
                quorum_time if stream_time is None else max(stream_time, quorum_time)
            )

        buffered = self._orders.read_last().filter(col("reason") == _HELD)
        candidates = classified.unionByName(buffered.withColumn("reason", lit(None)))
        is_due = coalesce(col("logged_at") <= from_micros(stream_time), lit(False))
        reason = when(is_accepted & ~is_due, _HELD).otherwise(col("reason"))
        self._orders.append(candidates.withColumn("reason", reason), label)
        clock = create_local_df(
            orders.sparkSession, _CLOCK_SCHEMA, [(stream_time, quorum_records)]
        )
        self._clock.append(clock, label)

    def _latest_witnesses(
        self, accepted: DataFrame, previous: list[list[int]]
    ) -> list[list[int]]:
        """Return timestamps and IDs of the batch's latest records, padded from previous batches."""
        records = accepted.select(
            unix_micros("logged_at").alias("at"), *RECORD_ID
        ).distinct()
        latest_records = records.orderBy(*map(desc, records.columns)).take(
            self._witnesses
        )
        unique_records = dict.fromkeys(map(tuple, [*latest_records, *previous]))
        return [list(record) for record in unique_records][: self._witnesses]

    def _hour_totals(self) -> DataFrame:
        # Add the skew tolerance so the watermark never closes a window that still accepts orders.
        watermark_delay = interval(self._grace + CLOCK_SKEW_TOLERANCE)
        return (
            self._orders.stream()
            .filter(col("reason").isNull())
            .withWatermark("ordered_at", watermark_delay)
            .select(
                window("ordered_at", "1 hour"), *RECORD_ID, "product_id", "quantity"
            )
            .dropDuplicates(["window", *RECORD_ID])
            .groupBy("window", "product_id")
            .agg(*order_measures())
            .select(
                col("window.start").alias("hour_start"),
                "product_id",
                "order_count",
                "units",
            )
        )
