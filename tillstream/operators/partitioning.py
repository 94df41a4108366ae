"""Repartitioning that scales the number of partitions with the data size.

A sort or an aggregation on a nearly unique key buffers all rows of its task. By default, Spark
gives such a task a whole compressed file split before the shuffle, and a fixed fraction of the
table after it.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Target uncompressed bytes per task.
TASK_BYTES = 64 << 20


def spread(rows: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Repartition by ``keys``, unless the uncompressed ``size`` in bytes fits in one task."""
    if size <= TASK_BYTES:
        return rows
    min_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(size / TASK_BYTES), min_partitions), *keys)


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Apply ``rows.dropDuplicates(keys)``, keeping partitions small for any input ``size``."""
    if size > TASK_BYTES:
        rows = spread(_deduplicate_within_batches(rows, list(keys)), keys, size)
    return rows.dropDuplicates(list(keys))


def _deduplicate_within_batches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, so duplicates do not skew the shuffle."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return rows.mapInArrow(keep_first_per_key, rows.schema)
