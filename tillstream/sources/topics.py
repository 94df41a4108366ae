"""Topics: append-only logs of keyed records used to exchange data between jobs."""

from __future__ import annotations

from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_element_at,
)

from tillstream.functions.text import as_text
from tillstream.operators.ranking import latest
from tillstream.sources.storage import Location
from tillstream.sources.stored import AppendTable
from tillstream.sources.tables import HEADERS_TYPE, RECORD_SCHEMA

# Topic names.
PRODUCTS_RAW = "products_raw"
PRODUCTS = "products"
ORDERS = "orders"
ORDER_STATS = "order_stats"
ORDERS_ENRICHED = "orders_enriched"
RECOMMENDATIONS = "recommendations"
RECOMMENDATION_RESPONSES = "recommendation_responses"

StartPosition = Literal["earliest", "latest"]

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


class Topic(Protocol):
    """A topic whose records conform to ``RECORD_SCHEMA``."""

    name: str

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(
        self, start: StartPosition = "earliest", checkpoint: Location | None = None
    ) -> DataFrame:
        """Stream the topic's records. ``start`` is ignored when resuming from a checkpoint."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish rows built with ``build_message_columns``, assigning new offsets."""

    def append(self, records: DataFrame, label: str | None = None) -> None:
        """Append records read from another topic."""


class TopicStore(Protocol):
    """A storage backend that provides topics by name."""

    def names(self) -> list[str] | None:
        """List the topic names, or return None if the store offers ``stream_matching`` instead."""

    def topic(self, name: str) -> Topic:
        """Return the named topic, which is created on first write."""


def build_message_columns(
    value: Column,
    key: Column | None = None,
    at: Column | None = None,
    **header_values: Column,
) -> list[Column]:
    """Build the message columns for ``Topic.publish``. Extra keyword arguments become headers."""
    return [
        (current_timestamp() if at is None else at).alias("logged_at"),
        (lit(None) if key is None else key).cast("binary").alias("msg_key"),
        value.cast("binary").alias("payload"),
        headers(**header_values).alias("headers"),
    ]


def headers(**values: Column) -> Column:
    """Build a headers column with the values encoded as text, or null if none are given."""
    entries = [
        struct(lit(k), v.cast("string").cast("binary")) for k, v in values.items()
    ]
    return (array(*entries) if entries else lit(None)).cast(HEADERS_TYPE)


def number_header(name: str) -> Column:
    """Parse the last header with key ``name`` into a bigint column of the same name."""
    matching_headers = F.filter("headers", lambda header: header["header_key"] == name)
    value = try_element_at(matching_headers, lit(-1))["header_value"]
    return value.cast("string").try_cast("bigint").alias(name)


def decode_key_and_value() -> list[Column]:
    """Decode a record's key and payload into ``key`` and ``value`` string columns."""
    return [as_text("msg_key").alias("key"), as_text("payload").alias("value")]


class ParquetTopic:
    """A topic backed by a Parquet table. Each labelled write is applied exactly once."""

    def __init__(
        self, location: Location, name: str, max_batch_bytes: int | None = None
    ):
        self.name = name
        self._table = AppendTable(location, RECORD_SCHEMA)
        self._max_batch_bytes = max_batch_bytes

    def read(self) -> DataFrame:
        return self._table.read()

    def writes(self) -> list[DataFrame]:
        """Return one DataFrame per write, oldest first."""
        return [self._table.read([name]) for name in self._table.segments()]

    def last_write(self) -> DataFrame:
        """Return the records from the latest write."""
        return self._table.read_last()

    def last_per_key(self) -> DataFrame:
        """Return the latest published message for each key, as in log compaction."""
        return latest(self.read(), ["msg_key"], ["offset_no"])

    def stream(
        self, start: StartPosition = "earliest", checkpoint: Location | None = None
    ) -> DataFrame:
        if start not in ("earliest", "latest"):
            raise ValueError(f"unknown start position {start!r}")
        start_segment = self._table.next_number() if start == "latest" else 0
        if checkpoint is not None:
            start_segment = self._remember_start(checkpoint, start_segment)
        return self._table.stream(start_segment, self._max_batch_bytes)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        # Each write task maps to a topic partition. Offsets increase across writes, with gaps.
        row_idx = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        partitioned = messages.withColumn(
            "partition_no", spark_partition_id().cast("bigint")
        )

        def assign_offsets(segment: int) -> DataFrame:
            return self._records(
                partitioned.withColumn("offset_no", row_idx + (segment << _ROW_BITS))
            )

        self._table.append_numbered(assign_offsets, label)

    def append(self, records: DataFrame, label: str | None = None) -> None:
        self._table.append(self._records(records), label)

    def _records(self, df: DataFrame) -> DataFrame:
        topic = lit(self.name).alias("topic")
        return df.select(
            "offset_no",
            "partition_no",
            topic,
            "logged_at",
            "msg_key",
            "payload",
            "headers",
        )

    def _remember_start(self, checkpoint: Location, start_segment: int) -> int:
        prefix = f"start-{self.name}@"
        markers = checkpoint.names(f"{prefix}*")
        if markers:
            return int(markers[0].removeprefix(prefix))
        (checkpoint / f"{prefix}{start_segment}").create_marker()
        return start_segment


class ParquetTopicStore:
    """A store of Parquet-backed topics, with one subfolder per topic."""

    def __init__(self, location: Location, max_batch_bytes: int | None = None):
        self._location = location
        self._max_batch_bytes = max_batch_bytes

    def names(self) -> list[str]:
        return self._location.names()

    def topic(self, name: str) -> ParquetTopic:
        return ParquetTopic(self._location / name, name, self._max_batch_bytes)
