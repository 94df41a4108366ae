"""Find rare duplicates among many keys without creating a Spark row for each unique key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.arrays import find_run_starts, mix_uint64
from tillstream.llm.tasks import Columns, map_batches, map_groups, compute_shard_count

_ENTRIES_PER_PARTITION = 500_000


def find_duplicate_key_entries(
    df: DataFrame,
    build_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
    expected_entries: int,
    batch_bytes: int,
) -> DataFrame:
    """Build entries from the input rows and return those whose key occurs more than once.

    Entries are integer columns matching ``schema``, with the 64-bit key first. They are shuffled as
    packed arrays, one per batch and target partition. Each batch sends a key to its hash partition
    only once. Further entries with that key are known duplicates and are distributed round-robin
    to avoid skew from hot keys.

    The first column of ``df`` must uniquely identify each row: sorting by it ensures that a retried
    task builds the same batches and sends every entry to the same partition.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(f"{schema}, is_shared boolean"))
    dtypes = [field.type.to_pandas_dtype() for field in arrow_schema]
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions,
        compute_shard_count(expected_entries, _ENTRIES_PER_PARTITION),
    )

    def partition_entries(batch: pa.RecordBatch) -> Columns:
        columns = [
            values.astype(dtype) for values, dtype in zip(build_entries(batch), dtypes)
        ]
        order, is_repeat, is_duplicate = _mark_duplicate_keys(columns[0])
        key_hashes = (
            mix_uint64(columns[0][order].view(np.uint64)) >> np.uint64(32)
        ).view(np.int64)
        partition_ids = (
            np.where(is_repeat, np.arange(len(order)), key_hashes) % num_partitions
        )
        partition_order = np.argsort(partition_ids)
        partition_ids, order = partition_ids[partition_order], order[partition_order]
        starts = find_run_starts(partition_ids)
        sorted_columns = [
            *(values[order] for values in columns),
            is_duplicate[partition_order],
        ]
        return partition_ids[starts], *(
            _pack_binary_array(values, starts) for values in sorted_columns
        )

    def select_duplicates(partition: pa.Table) -> Columns:
        *columns, is_known_duplicate = (
            np.frombuffer(b"".join(partition[name].to_pylist()), dtype)
            for name, dtype in zip(arrow_schema.names, dtypes)
        )
        order, _, is_duplicate = _mark_duplicate_keys(columns[0])
        duplicate_indices = order[is_duplicate | is_known_duplicate[order]]
        return [values[duplicate_indices] for values in columns]

    packed_schema = ", ".join(
        ["part int", *(f"{name} binary" for name in arrow_schema.names)]
    )
    sorted_df = df.sortWithinPartitions(df.columns[0])
    packed_df = map_batches(sorted_df, partition_entries, packed_schema, batch_bytes)
    return map_groups(packed_df, ["part"], select_duplicates, schema)


def _mark_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sort indices and two masks over the sorted keys: equal to previous, and non-unique."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_repeat = np.zeros(len(keys), bool)
    is_repeat[1:] = sorted_keys[1:] == sorted_keys[:-1]
    return order, is_repeat, is_repeat | np.roll(is_repeat, -1)


def _pack_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
