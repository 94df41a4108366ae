"""Compare each built-in query with its SQL definition on typical, edge-case and empty tables."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    rows,
    run_sql,
    run_checks_concurrently,
)
from tillstream.plans import get_all_queries
from tillstream.plans.definitions import (
    list_defined_queries,
    load_definition,
    inline_shared_relations,
)
from tillstream.sources.storage import materialize

QUERIES = get_all_queries()
# Sessions with this setting also check the physical plan of every table they write.
CHECK_WRITES_KEY = "tillstream.tests.checkWrites"
# Disabling broadcasts forces the salted join path that large tables would use.
CASES = {
    "ordinary": ("sf0.01", {}),
    "awkward": ("awkward", {CHECK_WRITES_KEY: "true"}),
    "salted": ("awkward", {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    "empty": ("empty", {}),
}


def check_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"the plan has a {operator}"


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if writer._df.sparkSession.conf.get(CHECK_WRITES_KEY, None):
            check_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


def check_query(spark, data_dirs: dict[str, str], name: str, case: str) -> None:
    dataset, settings = CASES[case]
    data_dir = data_dirs[dataset]
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    actual = result_df.toArrow()
    check_plan(result_df)
    if name in list_defined_queries():
        expected = run_sql(data_dir, load_definition(name))
        assert actual.column_names == expected.column_names
        assert_rows_equal(actual, rows(expected))


@pytest.fixture(scope="module")
def await_check(request, spark, data_dirs):
    yield from run_checks_concurrently(request, partial(check_query, spark, data_dirs))


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query(await_check, name, case):
    await_check(name=name, case=case)


def test_plan_check_detects_cross_join_on_write(spark):
    session = spark.newSession()
    session.conf.set(CHECK_WRITES_KEY, "true")
    with pytest.raises(AssertionError, match="the plan has a"):
        materialize(session.range(2).crossJoin(session.range(2).toDF("other")), "pairs")


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_closed_windows_contain_on_time_orders(spark, data_dirs, tables):
    reference_sql = """
        WITH in_time AS (
            SELECT *, date_trunc('hour', ordered_at) AS hour_start FROM complete_orders
            WHERE logged_at < hour_start + INTERVAL 3 HOUR
                AND ordered_at <= logged_at + INTERVAL 10 MINUTE
        ), clock AS (SELECT logged_at FROM in_time ORDER BY logged_at DESC LIMIT 1 OFFSET 2)
        SELECT hour_start, product_id, count(*), sum(quantity)::BIGINT FROM in_time
        WHERE hour_start + INTERVAL 190 MINUTE
            <= (SELECT max(ordered_at) FROM in_time WHERE logged_at <= (FROM clock))
        GROUP BY ALL
    """
    result_df = get_all_queries()["order_closed_windows_stream"](
        spark, data_dirs[tables]
    )
    assert_rows_equal(
        result_df,
        rows(run_sql(data_dirs[tables], inline_shared_relations(reference_sql))),
    )


def test_every_sql_definition_has_a_registered_query():
    assert set(list_defined_queries()) <= set(QUERIES)


def test_every_query_summary_is_listed_in_docs():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs
