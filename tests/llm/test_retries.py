"""Test that results are unchanged when a task fails after producing its output and is retried."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark import TaskContext

from tests.llm.support import get_test_data_path
from tests.support import assert_rows_equal, rows, run_checks_concurrently
from tillstream.llm import queries

# Local property that enables failure injection. It names a marker file tasks create before failing.
FAILURE_MARKER_KEY = "tests.deathNote"


@pytest.fixture(scope="module")
def outcome(request, spark, tmp_path_factory) -> Iterator:
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow
    marker_dir = tmp_path_factory.mktemp("deaths")

    def map_in_arrow_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            context = TaskContext.get()
            if context.attemptNumber() == 0 and (
                marker_path := context.getLocalProperty(FAILURE_MARKER_KEY)
            ):
                open(marker_path, "a").close()
                raise OSError("staged loss of a task")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    def check(name: str) -> None:
        query = getattr(queries, name)
        data_dir = get_test_data_path("sf0.001")
        spark.sparkContext.setLocalProperty(FAILURE_MARKER_KEY, "")
        baseline_rows = rows(query(spark, data_dir))
        spark.sparkContext.setLocalProperty(FAILURE_MARKER_KEY, str(marker_dir / name))
        assert_rows_equal(query(spark, data_dir), baseline_rows)
        assert baseline_rows and (marker_dir / name).exists()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "mapInArrow", map_in_arrow_with_failure)
        yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize(
    "name",
    [
        "near_copies",
        "repeated_passages",
        "archived_pages",
        "exact_copies",
        "packed_documents",
        "document_toxicity",
    ],
)
def test_result_is_unchanged_after_task_retry(outcome, name):
    outcome(name=name)
