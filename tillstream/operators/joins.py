"""Joins that handle skewed keys.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
That excludes the most common case: joining rows with an aggregate over the same key.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillstream.sources.storage import materialize_with_metrics

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Approximate compression ratio; Spark's broadcast threshold is meant for compressed file sizes.
_COMPRESSION_FACTOR = 4
# A key is hot if its row count exceeds this fraction of the average rows per task.
_HOT_TASK_SHARE = 0.25
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_SALT_COLUMN = "_salt"
_MAX_BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per key and a known uncompressed ``size`` in bytes.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise it is joined with
    a sort-merge join, salting the hot keys of the other side.
    """

    table: DataFrame
    size: float

    @classmethod
    def store(cls, table: DataFrame, label: str) -> LookupTable:
        """Materialize a table to shared scratch storage, estimating its size in the same pass."""
        materialized_df, metrics = materialize_with_metrics(
            table, label, size=F.sum(estimate_row_bytes(table))
        )
        return cls(materialized_df, metrics["size"] or 0)

    def renamed(self, *columns: str) -> LookupTable:
        """Return this lookup table with its columns renamed."""
        return LookupTable(self.table.toDF(*columns), self.size)

    def join_to(
        self, rows: DataFrame, join_keys: Sequence[str], how: JoinType = "inner"
    ) -> DataFrame:
        """Compute ``rows.join(table, join_keys, how)`` using a broadcast or salted join."""
        if self.size <= _COMPRESSION_FACTOR * _broadcast_threshold(rows.sparkSession):
            return rows.join(broadcast(self.table), list(join_keys), how)
        return SaltedDataFrame(rows, join_keys).join(self.table.hint("merge"), how)


class SaltedDataFrame:
    """A DataFrame wrapper that salts hot keys to distribute them across tasks in joins.

    Key frequencies are computed once, and each hot key gets a salt count based on its share of the
    rows. The salt is derived from the row's partition ID, so even identical rows are distributed,
    and a retried task assigns the same salts.
    """

    def __init__(self, rows: DataFrame, join_keys: Sequence[str]):
        self._rows, self._keys = rows, list(join_keys)
        self._salts = _compute_salt_counts(rows, join_keys)

    def join(self, table: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Join a table with few rows per key, replicating its hot-key rows for every salt."""
        if self._salts is None:
            return self._rows.join(table, self._keys, how)
        salted_df = self._rows.withColumn(
            _SALT_COLUMN, spark_partition_id() % self._salts
        )
        replicated_df = table.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self._salts - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )


class BloomFilter:
    """A Bloom filter of the strings in a one-column DataFrame, stored as a table of 64-bit words.

    The table has at most ``_MAX_BLOOM_FILTER_WORDS`` rows, so it is safe to broadcast. Adding more
    strings only raises the false positive rate.
    """

    def __init__(self, members: DataFrame):
        word_index, bit_mask = self._slot(members[0])
        self._words = members.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )

    def keep(self, rows: DataFrame, text: Column) -> DataFrame:
        """Return all rows whose ``text`` is a member, plus any false positives."""
        return self._join(rows, text, "left_semi")

    def reject(self, rows: DataFrame, text: Column) -> DataFrame:
        """Return the rows whose ``text`` is definitely not a member; the complement of ``keep``."""
        return self._join(rows, text, "left_anti")

    def _join(self, rows: DataFrame, text: Column, how: JoinType) -> DataFrame:
        word_index, bit_mask = self._slot(text)
        is_bit_set = (word_index == col("_word")) & (
            bit_mask.bitwiseAND(col("_bits")) != 0
        )
        return rows.join(broadcast(self._words), is_bit_set, how)

    @staticmethod
    def _slot(text: Column) -> tuple[Column, Column]:
        text_hash = xxhash64(text)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(text_hash, 64).cast("int")
        )
        return pmod(shiftright(text_hash, 6), _MAX_BLOOM_FILTER_WORDS), bit_mask


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _compute_salt_counts(rows: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return an expression for the salt count of each row's key, or None if no key is hot."""
    # Cast to string so a number hashes the same on both sides of the join regardless of type width.
    key_hash = xxhash64(*(col(name).cast("string") for name in join_keys))
    key_counts, metrics = materialize_with_metrics(
        rows.groupBy(key_hash.alias("key")).count(), "key-counts", rows=F.sum("count")
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = math.ceil(_HOT_TASK_SHARE * (metrics["rows"] or 0) / num_partitions)

    # Only a few keys per task can be this large. Powers of two keep the expression short.
    keys_by_salt_count = defaultdict(list)
    for hot_key, count in key_counts.filter(col("count") > rows_per_salt).collect():
        keys_by_salt_count[2 ** math.ceil(math.log2(count / rows_per_salt))].append(
            hot_key
        )
    if not keys_by_salt_count:
        return None
    return coalesce(
        *(
            when(key_hash.isin(hot_keys), n)
            for n, hot_keys in keys_by_salt_count.items()
        ),
        lit(1),
    )


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an expression estimating the uncompressed size of each row in bytes."""
    variable_width_sizes = (
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    return sum(variable_width_sizes, lit(8 * (len(table.columns) + 1)).cast("bigint"))
