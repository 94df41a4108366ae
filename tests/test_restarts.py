"""Test that streaming results are unaffected by input order, batching and restarts."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, rows, run_sql, run_checks_concurrently
from tillstream.plans import get_all_queries
from tillstream.plans.definitions import load_definition
from tillstream.plans.workspace import Workspace
from tillstream.sources.storage import Location
from tillstream.sources.tables import SCHEMAS

# Maps each streaming query to the raw tables it reads as streams.
STREAM_INPUT_TABLES = {
    "broker_alert_stream": ["metric_samples"],
    "catalog_files_to_index": ["catalog_files"],
    "catalog_upsert_stream": ["product_log"],
    "client_sessions_stream": ["client_calls"],
    "document_index_sink": ["product_log", "order_log"],
    "name_postings": ["product_log"],
    "order_calls_to_totals": ["client_calls"],
    "order_enrich_stream": ["order_log"],
    "order_hourly_stream": ["order_log"],
    "order_totals_dedup_stream": ["order_log"],
    "order_totals_stream": ["order_log"],
    "order_trending_stream": ["order_log"],
    "product_screen_reload": ["product_log"],
    "product_screen_stream": ["product_log"],
    "recommend_throttle_stream": ["recommend_log"],
    "search_order_attribution_stream": ["client_calls"],
    "shop_full_run": ["catalog_files", "client_calls"],
    "topic_mirror": ["product_log", "order_log"],
}
# Maps each job that is sensitive to event ordering to its event-time column.
EVENT_TIME_COLUMNS = {
    "broker_alert_stream": "scraped_at",
    "client_sessions_stream": "called_at",
    "order_trending_stream": "logged_at",
    "recommend_throttle_stream": "logged_at",
    "search_order_attribution_stream": "called_at",
}
NUM_INPUT_BATCHES = 3


def write_input_batch(
    table_path: Path,
    input_dir: Path,
    batch_id: int,
    num_batches: int,
    sorted_by: str | None,
) -> None:
    table = pq.read_table(table_path)
    if sorted_by:
        table = table.sort_by(sorted_by)
    batch_size = -(-len(table) // num_batches)
    (input_dir / table_path.name).mkdir(exist_ok=True)
    pq.write_table(
        table.slice(batch_id * batch_size, batch_size),
        input_dir / table_path.name / f"{batch_id}.parquet",
    )


@pytest.fixture(scope="module")
def await_check(request, spark, data_dirs, tmp_path_factory, crash_after_every_write):
    source_dir = Path(data_dirs["awkward"])
    input_root = tmp_path_factory.mktemp("inboxes")

    def check_query(name: str, sorted_by: str | None) -> None:
        input_dir = input_root / f"{name}-{sorted_by}"
        session = spark.newSession()
        input_dir.mkdir()
        session.conf.set("spark.sql.shuffle.partitions", 2)

        def run_query():
            return get_all_queries()[name](session, str(input_dir))

        for table in SCHEMAS.keys() - set(STREAM_INPUT_TABLES[name]):
            write_input_batch(source_dir / f"{table}.parquet", input_dir, 0, 1, None)
        for batch_id in range(NUM_INPUT_BATCHES):
            for table in STREAM_INPUT_TABLES[name]:
                write_input_batch(
                    source_dir / f"{table}.parquet",
                    input_dir,
                    batch_id,
                    NUM_INPUT_BATCHES,
                    sorted_by,
                )
            if batch_id == 1 and not sorted_by:
                assert crash_after_every_write(str(input_dir), run_query) > 0
            else:
                result_df = run_query()
        assert_rows_equal(result_df, rows(run_sql(source_dir, load_definition(name))))

    # Derive the workspace folder from the input directory so reruns resume instead of starting over.
    fixed_folder = property(
        lambda workspace: Location(workspace.spark, workspace.data_dir) / "work"
    )
    with patch.object(Workspace, "folder", fixed_folder):
        yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize(
    ("name", "sorted_by"),
    [*((name, None) for name in STREAM_INPUT_TABLES), *EVENT_TIME_COLUMNS.items()],
)
def test_results_are_unaffected_by_batching_and_crashes(await_check, name, sorted_by):
    await_check(name=name, sorted_by=sorted_by)
