"""Schemas and readers for the raw tables, each a file or folder named ``<table>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HEADERS_TYPE = "array<struct<header_key: string, header_value: binary>>"
RECORD_SCHEMA = (
    "offset_no bigint, partition_no bigint, topic string, logged_at timestamp, "
    f"msg_key binary, payload binary, headers {HEADERS_TYPE}"
)

# Unique key of a record within a topic; a row with a duplicate key is a replay.
RECORD_ID = ("partition_no", "offset_no")
LOG_ORDER = ("logged_at", *RECORD_ID)

SCHEMAS = {
    "order_log": RECORD_SCHEMA,
    "product_log": RECORD_SCHEMA,
    "recommend_log": RECORD_SCHEMA,
    "consumer_commits": (
        "commit_id bigint, group_name string, topic string, partition_no bigint, "
        "committed_at timestamp, next_offset bigint"
    ),
    "banned_lists": "version_no bigint, saved_at timestamp, body binary",
    "candidate_terms": "line_id bigint, line_text string",
    "catalog_files": "file_id bigint, file_name string, uploaded_at timestamp, body string",
    "client_calls": (
        "call_id bigint, called_at timestamp, terminal_id bigint, login string, "
        "command string, arg1 string, arg2 string"
    ),
    "search_responses": "call_id bigint, received_at timestamp, body string",
    "metric_samples": (
        "scraped_at timestamp, site string, job string, instance string, metric string, "
        "labels string, reading double"
    ),
    "bean_readings": (
        "scraped_at timestamp, site string, instance string, bean string, reading double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a raw table as a stream, picking up new files in later micro-batches."""
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return stream_files(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], **options)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Stream a single file or all files arriving in a folder, regardless of modification time."""
    # The file source treats a plain path as a folder, whereas a glob also matches a single file.
    pattern = re.sub(r"(\w)/*$", r"[\1]", path)
    return spark.readStream.load(
        pattern, file_format, schema, maxFileAge="36500d", **options
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from the given column expressions."""
    return spark.range(1, numPartitions=1).select(*columns)
