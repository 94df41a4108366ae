"""Incremental replication of a topic to a standby, starting from a consumer's committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    octet_length,
    xxhash64,
)

from tillstream.logs.consumers import get_latest_committed_offsets
from tillstream.logs.health import PARTITION_KEY
from tillstream.operators.joins import LookupTable
from tillstream.sources.storage import Location, materialize
from tillstream.sources.stored import KeyedTable
from tillstream.sources.tables import LOG_ORDER, RECORD_ID
from tillstream.sources.topics import ParquetTopic

# The consumer group under which the mirror commits its offsets.
MIRROR_GROUP = "mirror"
_MAX_REPORTED_PARTITIONS = 20


class StandbyMismatchError(RuntimeError):
    """Raised when the standby's records do not exactly match the source."""


def get_offsets_table(location: Location) -> KeyedTable:
    """Return the table that tracks the next offset to replicate per topic and partition."""
    return KeyedTable(
        location, "topic string, partition_no bigint, next_offset bigint", PARTITION_KEY
    )


def get_committed_offsets(commits: DataFrame, group: str = MIRROR_GROUP) -> DataFrame:
    """Return a consumer group's latest committed offsets in the ``get_offsets_table`` schema."""
    group_commits = commits.filter(col("group_name") == group)
    return get_latest_committed_offsets(group_commits).select(
        *PARTITION_KEY, "next_offset"
    )


def get_records_before_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the deduplicated records below their partition's ``next_offset``."""
    flagged = _with_is_read(records, LookupTable.store(offsets, "positions"))
    return flagged.filter("is_read").drop("is_read").distinct()


def _with_is_read(records: DataFrame, offsets: LookupTable) -> DataFrame:
    is_read = coalesce(col("offset_no") < col("next_offset"), lit(False))
    joined = offsets.join_to(records, PARTITION_KEY, "left")
    return joined.select(*records.columns, is_read.alias("is_read"))


def catch_up(
    source: DataFrame, standby: ParquetTopic, offsets_table: KeyedTable
) -> DataFrame:
    """Copy missing records to the standby, verify it, upsert offsets and return the copied records."""
    saved_offsets = LookupTable.store(offsets_table.read(), "positions")
    unread = (
        _with_is_read(source, saved_offsets)
        .filter("not is_read")
        .drop("is_read")
        .distinct()
    )
    # A run interrupted between the append and the upsert leaves records past the saved offsets.
    already_copied = (
        _with_is_read(standby.read(), saved_offsets)
        .filter("not is_read")
        .select(*RECORD_ID)
    )
    missing = materialize(
        unread.join(already_copied, list(RECORD_ID), "left_anti"), "missing"
    )
    if not missing.isEmpty():
        standby.append(missing)
    verify_standby(source, standby.read())
    offsets_table.upsert(
        source.groupBy(*PARTITION_KEY).agg(
            (F.max("offset_no") + 1).alias("next_offset")
        )
    )
    return missing


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Summarize row count, distinct records, offset range and payload size per topic partition."""
    return records.groupBy(*PARTITION_KEY).agg(
        count("*").alias("row_count"),
        count_distinct("offset_no").alias("records"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        count_if(isnull("payload")).alias("null_payloads"),
        coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
    )


def verify_standby(source: DataFrame, standby: DataFrame) -> None:
    """Check that each partition's record count and checksum match, ignoring source replays."""
    # xxhash64 skips nulls, so the null flag distinguishes key-only from payload-only records.
    hash_columns = (*LOG_ORDER, "msg_key", isnull("msg_key"), "payload", "headers")
    content_hash = xxhash64(*hash_columns).alias("content")

    def select_hashes(records: DataFrame, sign: int) -> DataFrame:
        return records.select("partition_no", "content", lit(sign).alias("sign"))

    combined = select_hashes(
        source.select(*RECORD_ID, content_hash).distinct(), 1
    ).union(select_hashes(standby.select(*RECORD_ID, content_hash), -1))
    is_mismatch = (F.sum("sign") != 0) | (bit_xor("content") != 0)
    mismatched = (
        combined.groupBy("partition_no")
        .agg(is_mismatch.alias("differs"))
        .filter("differs")
    )
    partition_ids = sorted(
        row.partition_no for row in mismatched.take(_MAX_REPORTED_PARTITIONS)
    )
    if partition_ids:
        raise StandbyMismatchError(
            f"the standby differs from its source in partitions {partition_ids}"
        )
