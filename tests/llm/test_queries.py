"""Test the built-in corpus queries against their reference SQL on populated and empty tables."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import get_test_data_path
from tests.support import create_arrow_table, assert_rows_equal, rows
from tillstream.llm import queries
from tillstream.llm.tables import SCHEMAS


def assert_matches_reference(spark, data_dir: str, query_name: str) -> None:
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(queries.read_reference_sql(query_name)).to_arrow_table()
    actual_df = getattr(queries, query_name)(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, rows(expected))


@pytest.mark.parametrize(
    "name", ["archived_pages", "exact_copies", "near_copies", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, name):
    assert_matches_reference(spark, get_test_data_path(), name)


@pytest.mark.parametrize("name", ["archived_pages", "nearest_embeddings"])
def test_query_runs_on_empty_tables(spark, tmp_path, name):
    for table, schema in SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), tmp_path / f"{table}.parquet")
    assert_matches_reference(spark, str(tmp_path), name)
