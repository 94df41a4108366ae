"""Estimate the most frequent products in the order stream using bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import is_filled
from tillstream.orders.records import parse_orders
from tillstream.sources.storage import Location, materialize, materialize_with_metrics
from tillstream.sources.stored import AppendTable
from tillstream.streaming.runner import StreamSettings


class HeavyHitters:
    """A mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).

    Each batch's counts are merged into a summary of at most ``max_counters`` counters, then the
    count ranked ``max_counters + 1`` is subtracted from all of them. Each estimate undercounts by
    at most ``shortfall``, an error bound that never exceeds ``total_rows / max_counters``.
    """

    def __init__(self, location: Location, max_counters: int = 2_000):
        schema = "product_id string, rows bigint, total_rows bigint, shortfall bigint"
        self.summaries = AppendTable(location, schema)
        self._counters = max_counters

    def read(self, share: float = 0.005) -> DataFrame:
        """Return all products with at least ``share`` of the rows, and possibly some just below."""
        upper_bound = col("rows") + col("shortfall")
        candidates = self.summaries.read_last().filter(
            upper_bound / col("total_rows") >= share
        )
        return candidates.select(
            "product_id", col("rows").alias("estimated_rows"), "total_rows"
        )

    def start(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        orders = parse_orders(records).filter(is_filled("productId"))
        products = orders.select(col("productId").alias("product_id"))
        return settings.start("heavy_hitters", products, self._merge)

    def _merge(self, products: DataFrame, label: str) -> None:
        if self.summaries.holds(label):
            return
        summary = self.summaries.read_last()
        total_rows, error_bound = summary.select("total_rows", "shortfall").first() or (
            0,
            0,
        )
        counts = (
            products.select(
                "product_id", lit(1).alias("rows"), lit(1).alias("new_rows")
            )
            .unionByName(summary.select("product_id", "rows"), allowMissingColumns=True)
            .groupBy("product_id")
            .agg(F.sum("rows").alias("rows"), count("new_rows").alias("new_rows"))
        )
        counts, batch_metrics = materialize_with_metrics(
            counts, "counts", rows=F.sum("new_rows")
        )
        top_counts = counts.orderBy(desc("rows"), "product_id").limit(
            self._counters + 1
        )
        top_counts = materialize(top_counts, "leaders")
        num_counters, min_count = top_counts.agg(count("*"), F.min("rows")).first()
        decrement = min_count if num_counters > self._counters else 0
        self.summaries.append(
            top_counts.select(
                "product_id",
                (col("rows") - decrement).alias("rows"),
                lit(total_rows + (batch_metrics["rows"] or 0))
                .cast("bigint")
                .alias("total_rows"),
                lit(error_bound + decrement).cast("bigint").alias("shortfall"),
            ),
            label,
        )
