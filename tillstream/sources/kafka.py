"""Kafka-backed topics. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.sources.storage import Location
from tillstream.sources.tables import HEADERS_TYPE
from tillstream.sources.topics import StartPosition


@dataclass(frozen=True)
class KafkaCluster:
    """Kafka connection settings. Client properties (TLS, SASL) are excluded from ``repr``."""

    spark: SparkSession = field(repr=False)
    servers: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_batch_records: int | None = None

    def names(self) -> None:
        """Return None, because Spark's Kafka connector cannot list topics."""
        return None

    def topic(self, name: str) -> KafkaTopic:
        return KafkaTopic(self, name)

    def stream_matching(self, pattern: str) -> DataFrame:
        """Stream all records from current and future topics whose full name matches ``pattern``."""
        return self.stream(self.read_options("earliest", subscribePattern=pattern))

    def stream(self, read_options: Mapping[str, str]) -> DataFrame:
        reader = self.spark.readStream.format("kafka")
        if self.max_batch_records:
            reader = reader.option("maxOffsetsPerTrigger", self.max_batch_records)
        return from_kafka_rows(reader.options(**read_options).load())

    def read_options(self, start: StartPosition, **subscription: str) -> dict[str, str]:
        source_options = {
            **subscription,
            "startingOffsets": start,
            "includeHeaders": "true",
        }
        return {**self.options(), **source_options}

    def options(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        client_config = {**self.properties, "bootstrap.servers": self.servers}
        return {f"kafka.{key}": value for key, value in client_config.items()}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with broker-assigned offsets. A retried batch is sent again (at-least-once)."""

    cluster: KafkaCluster
    name: str

    def read_options(self, start: StartPosition) -> dict[str, str]:
        return self.cluster.read_options(start, subscribe=self.name)

    def read(self) -> DataFrame:
        reader = self.cluster.spark.read.format("kafka")
        return from_kafka_rows(reader.options(**self.read_options("earliest")).load())

    def stream(
        self, start: StartPosition = "earliest", checkpoint: Location | None = None
    ) -> DataFrame:
        return self.cluster.stream(self.read_options(start))

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        self.append(messages.drop("partition_no"), label)

    def append(self, records: DataFrame, label: str | None = None) -> None:
        """Write records to their original partition numbers, which must exist in this topic."""
        writer = to_kafka_rows(records).write.format("kafka")
        writer.options(**self.cluster.options(), topic=self.name).save()


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    return df.select(
        col("offset").alias("offset_no"),
        col("partition").cast("bigint").alias("partition_no"),
        "topic",
        col("timestamp").alias("logged_at"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        col("headers").cast(HEADERS_TYPE).alias("headers"),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert messages or records to the Kafka sink schema, keeping the partition if present."""
    partition = col("partition_no") if "partition_no" in records.columns else lit(None)
    return records.select(
        partition.cast("int").alias("partition"),
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        col("headers")
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )
