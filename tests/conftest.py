"""Shared fixtures: the Spark session, raw table directories and per-test temporary storage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.awkward_shop import EdgeCaseDataGenerator
from tests.support import create_arrow_table, run_sql
from tillstream.plans import get_all_queries
from tillstream.plans.definitions import inline_shared_relations
from tillstream.session import build_session
from tillstream.sources.storage import Location
from tillstream.sources.tables import SCHEMAS
from tillstream.sources.topics import ParquetTopicStore
from tillstream.streaming.runner import StreamSettings


class DataFolders(dict):
    """Map generated dataset names to directories. Other names resolve under TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Half-hour UTC offset and a DST transition within the data: neither may affect results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tillstream tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, str]:
    """Return raw table directories by dataset name: three scale factors, edge cases and empty."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    EdgeCaseDataGenerator(seed=1).write(edge_case_dir)
    for name, schema in SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), empty_dir / f"{name}.parquet")
    return DataFolders(awkward=str(edge_case_dir), empty=str(empty_dir))


@pytest.fixture(scope="module")
def query(spark, data_dir) -> Callable[[str], pd.DataFrame]:
    """Run a registered query by name on the test module's ``data_dir``."""
    return lambda name: get_all_queries()[name](spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def sql(data_dir) -> Callable[[str], pd.DataFrame]:
    """Run SQL over the shared relations on the test module's ``data_dir``."""
    return lambda statement: run_sql(
        data_dir, inline_shared_relations(statement)
    ).to_pandas()


@pytest.fixture(scope="module")
def orders(sql) -> pd.DataFrame:
    return sql("FROM complete_orders")


@pytest.fixture(scope="session")
def crash_after_every_write() -> Iterator[Callable[[str, Callable[[], object]], int]]:
    """Yield a job runner that injects a crash after each write under a given path.

    The runner restarts the job until it succeeds and returns the number of crashes.
    """
    crash_prefixes: set[str] = set()
    original_move_to = Location.move_to

    def move_and_crash(source: Location, target: Location) -> None:
        original_move_to(source, target)
        if target.path.startswith(tuple(crash_prefixes)):
            raise OSError("staged crash")

    def run_with_restarts(path: str, run_job: Callable[[], object]) -> int:
        crash_prefixes.add(f"{path}/")
        for crash_count in range(20):
            try:
                run_job()
            except StreamingQueryException as error:
                if "staged crash" not in str(error):
                    raise
            else:
                crash_prefixes.remove(f"{path}/")
                return crash_count
        raise AssertionError("the job repeats its writes")

    with patch.object(Location, "move_to", move_and_crash):
        yield run_with_restarts


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def topics(folder) -> ParquetTopicStore:
    return ParquetTopicStore(folder / "topics")


@pytest.fixture
def settings(folder) -> StreamSettings:
    return StreamSettings(folder / "checkpoints", state_partitions=2)
