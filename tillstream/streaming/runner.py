"""Start, drain and stop streaming queries."""

from __future__ import annotations

import signal
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import PARQUET_SETTINGS, session_settings
from tillstream.sources.storage import Location, scratch_scope

# Takes a micro-batch and its label, an idempotency key that is stable across retries.
BatchHandler = Callable[[DataFrame, str], None]

BATCH_BYTES_PER_CORE = 128 << 20

_POLL_SECONDS = 0.5
_STATE_STORE = "spark.sql.streaming.stateStore"
_OFF_HEAP_STATE = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Streaming job configuration. Each job checkpoints to a subdirectory of ``checkpoints``.

    With a trigger ``interval`` such as "10 seconds", a job runs until stopped; without one, it
    processes the available data and terminates. ``state_partitions`` is fixed for the lifetime of a
    checkpoint and defaults to the session's shuffle partitions if set, otherwise to the cluster's
    core count. Deduplication state is retained for ``replay_horizon``, or indefinitely by default.
    """

    checkpoints: Location
    interval: str | None = None
    state_partitions: int | None = None
    replay_horizon: timedelta | None = None

    def start(
        self,
        job_name: str,
        df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query that calls ``handler`` on every micro-batch."""
        spark = df.sparkSession

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope():
                handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(run_batch)
        )
        with session_settings(spark, self._session_settings()):
            return writer.start(checkpointLocation=(self.checkpoints / job_name).path)

    def for_input(self, source: Location) -> StreamSettings:
        """Return a copy of the settings with a checkpoint directory specific to ``source``."""
        source_id = uuid.uuid5(uuid.NAMESPACE_URL, source.uri).hex
        return replace(self, checkpoints=self.checkpoints / "inputs" / source_id)

    def let_finish(self, query: StreamingQuery) -> None:
        """With no trigger interval, await termination so downstream jobs see the full output."""
        if not self.interval:
            query.awaitTermination()

    def _session_settings(self) -> dict[str, str]:
        spark = self.checkpoints.spark
        partitions_key = "spark.sql.shuffle.partitions"
        num_cores = str(spark.sparkContext.defaultParallelism)
        defaults = {**_OFF_HEAP_STATE, **PARQUET_SETTINGS, partitions_key: num_cores}
        settings = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        if self.state_partitions:
            settings[partitions_key] = str(self.state_partitions)
        return settings


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return a micro-batch size limit that keeps shuffle partitions small at one per core."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries on context exit, even if an exception is raised."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for queries started without a trigger interval; if one fails, stop the others."""
    run_jobs(queries)


def run_jobs(
    jobs: Iterable[StreamingQuery],
    stop_event: threading.Event | None = None,
    more: Callable[[], Iterable[StreamingQuery]] | None = None,
) -> None:
    """Block until all queries finish, one fails, or ``stop_event`` is set, then stop them all.

    ``jobs`` may start queries lazily. If one fails to start, those already started are stopped.
    ``more`` is polled for additional queries, even while none are running.
    """
    stop_event = stop_event or threading.Event()
    with ExitStack() as stack:
        active_queries = []

        def register_queries(queries: Iterable[StreamingQuery]) -> None:
            for query in queries:
                stack.callback(query.stop)
                active_queries.append(query)

        register_queries(jobs)
        while (active_queries or more) and not stop_event.wait(
            0 if active_queries else _POLL_SECONDS
        ):
            timeout = _POLL_SECONDS / min(max(len(active_queries), 1), 100)
            active_queries[:] = [
                query for query in active_queries if not query.awaitTermination(timeout)
            ]
            register_queries(more() if more else ())


@contextmanager
def stop_requests() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM while the context is active."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
