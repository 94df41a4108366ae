"""Running NumPy code in Spark tasks, and keeping the disk use of multi-step jobs low."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from pathlib import Path
from threading import Lock
from typing import Any, Concatenate, ParamSpec

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillstream
from tillstream.session import session_settings
from tillstream.sources.storage import (
    get_application_folder,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

# The columns of some rows, in the order of their schema: lists, NumPy arrays or Arrow arrays.
Columns = Sequence[Any]
Options = ParamSpec("Options")
Operator = Callable[Concatenate[DataFrame, Options], DataFrame]

BATCH_BYTES = 16 << 20

_RESOURCE_SAVING_CONF = {
    # Every step ends in a stored table, so its shuffle files are of no use afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}

_initialized_app_ids: set[str] = set()
_initialization_lock = Lock()


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function to non-empty batches of rows that hold about ``batch_bytes`` at most."""

    def each_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(function, _split_batch(batch, batch_bytes))

    return map_partitions(rows, each_batch, schema)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a generator to the stream of each task's batches."""
    fields = _prepare_executors(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (_batch(c, fields) for c in function(batches)), schema
    )


def map_column(
    spark: SparkSession,
    column: Column,
    function: Callable[[list], Any],
    result_type: str,
) -> Column:
    """A column computed from batches of another's values, which leaves the rows where they are."""
    field = _prepare_executors(spark, f"result {result_type}").field("result")

    def each_batch(values: pa.Array) -> pa.Array:
        return pa.array(function(values.to_pylist()), field.type)

    return arrow_udf(each_batch, result_type)(column)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to each group as a whole. The caller keeps the groups small."""
    return stream_groups(
        rows, keys, lambda parts: function(pa.Table.from_batches(parts)), schema
    )


def stream_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Iterable[pa.RecordBatch]], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to the stream of each group's batches."""
    fields = _prepare_executors(rows.sparkSession, schema)

    def each_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _batch(function(batches), fields)

    return rows.groupBy(*keys).applyInArrow(each_group, schema)


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    """Rows as columns."""
    return list(zip(*rows))


def numbers(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def compute_shard_count(total: int | None, per_shard: int) -> int:
    """The number of shards, at least one, that a measured total calls for."""
    return max(1, -(-(total or 0) // per_shard))


def compute_shard_id(count: int | Column, *columns: Column | str) -> Column:
    """A number below ``count`` that depends only on the columns, so that retried tasks agree."""
    return pmod(xxhash64(*columns), lit(count))


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Free each step's shuffle files when it ends, and the block's scratch tables after it."""
    with scratch_scope(), session_settings(spark, _RESOURCE_SAVING_CONF):
        yield


def stores_result(operator: Operator[Options]) -> Operator[Options]:
    """Run an operator in a working space of which only its result stays, in shared storage."""

    @wraps(operator)
    def run(
        rows: DataFrame, /, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        target = create_scratch_folder(rows.sparkSession, operator.__name__.strip("_"))
        with working_space(rows.sparkSession):
            return write_table(operator(rows, *args, **kwargs), target)

    return run


def _split_batch(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > limit:
        middle = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, middle), limit)
        yield from _split_batch(batch.slice(middle), limit)
    elif batch.num_rows:
        yield batch


def _batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    columns = columns or [[]] * len(fields)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, fields, strict=True)
    ]
    return pa.record_batch(arrays, fields)


def _prepare_executors(spark: SparkSession, schema: str) -> pa.Schema:
    """Make this library importable on the executors, and return the Arrow form of a schema."""
    context = spark.sparkContext
    with _initialization_lock:
        if context.applicationId not in _initialized_app_ids:
            archive = get_application_folder(spark) / "tillstream-sources.zip"
            archive.write_bytes(_zip_sources())
            context.addPyFile(archive.uri)
            _initialized_app_ids.add(context.applicationId)
    return to_arrow_schema(StructType.fromDDL(schema))


def _zip_sources() -> bytes:
    package = Path(tillstream.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    return buffer.getvalue()
