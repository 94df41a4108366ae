"""Execution context for the predefined queries."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.screening.lists import BannedLists
from tillstream.screening.screen import filter_allowed
from tillstream.sources.storage import Location, create_scratch_folder
from tillstream.sources.tables import read_table, stream_table
from tillstream.sources.topics import PRODUCTS, ParquetTopic, ParquetTopicStore
from tillstream.streaming.runner import (
    StreamSettings,
    get_max_batch_bytes,
    await_queries,
)
from tillstream.streaming.screening import start_screening

# Train/test cutoff: models are trained on data before this date and evaluated on the rest.
TRAINING_END = date(2025, 4, 14)


class Workspace:
    """Access to a directory's raw tables, plus scratch storage for derived topics and tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str, in_one_batch: bool = False) -> DataFrame:
        max_batch_bytes = None if in_one_batch else get_max_batch_bytes(self.spark)
        return stream_table(self.spark, self.data_dir, name, max_batch_bytes)

    @cached_property
    def banned(self) -> BannedLists:
        return BannedLists(self.table("banned_lists"))

    @cached_property
    def folder(self) -> Location:
        return create_scratch_folder(self.spark, "query")

    @cached_property
    def topics(self) -> ParquetTopicStore:
        return ParquetTopicStore(
            self.folder / "topics", get_max_batch_bytes(self.spark)
        )

    @cached_property
    def settings(self) -> StreamSettings:
        return StreamSettings(self.folder / "checkpoints")

    def screen(self, raw_stream: DataFrame) -> ParquetTopic:
        """Screen a stream of raw products and return the output topic."""
        products_topic = self.topics.topic(PRODUCTS)
        await_queries(
            start_screening(raw_stream, products_topic, self.banned, self.settings)
        )
        return products_topic

    def screened_product_stream(self) -> DataFrame:
        """Stream the products topic, screening inline if the banned list can be broadcast."""
        raw_stream = self.stream("product_log")
        if self.banned.newest.is_shipped:
            return filter_allowed(raw_stream, self.banned.newest).withColumn(
                "topic", lit(PRODUCTS)
            )
        return self.screen(raw_stream).stream()
