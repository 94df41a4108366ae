"""Helpers for building test rows and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(seconds: float = 0, **duration: float) -> datetime:
    """Return the timestamp at the given offset from Monday 3 March 2025, 00:00 UTC."""
    return START + timedelta(seconds=seconds, **duration)


def create_arrow_table(schema: str, data: Iterable[tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def create_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, data), schema)


def record(
    offset: int,
    payload: str | bytes | None,
    logged_at: datetime = START,
    partition: int = 0,
    topic: str = "orders",
    key: bytes | None = None,
    headers: list | None = None,
) -> tuple:
    """Build a topic log row."""
    payload_bytes = payload.encode() if isinstance(payload, str) else payload
    return (offset, partition, topic, logged_at, key, payload_bytes, headers)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual_rows = rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the raw tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def run_checks_concurrently(
    request, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Run ``check`` concurrently with the parameters of each test that uses the calling fixture.

    A single small job leaves most cores idle. Yields a function that waits for a given case and
    re-raises its exception, if any.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
