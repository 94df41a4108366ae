"""Replicate topics to a standby store."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.storage import create_scratch_folder, write_table
from tillstream.sources.topics import ORDERS, PRODUCTS, TopicStore
from tillstream.streaming.runner import StreamSettings, run_jobs

DEFAULT_WHITELIST = f"{PRODUCTS},{ORDERS}"

# Sentinel that cannot collide with a valid topic name.
_ALL_MATCHING = "@matching"


def _parse_whitelist(whitelist: str) -> list[str]:
    return [entry.strip() for entry in whitelist.split(",") if entry.strip()]


def is_whitelisted(topic_name: str, whitelist: str) -> bool:
    """Return whether the topic name fully matches any of the comma-separated patterns."""
    return any(
        re.fullmatch(pattern, topic_name) for pattern in _parse_whitelist(whitelist)
    )


def start_mirror(
    sources: Mapping[str, DataFrame],
    target: TopicStore,
    whitelist: str,
    settings: StreamSettings,
) -> Iterator[StreamingQuery]:
    """Replicate each whitelisted stream unchanged to the target topic of the same name.

    Every topic has its own query and checkpoint, so the whitelist can change between runs.
    Queries start lazily as the iterator is consumed.
    """
    for name, records in sources.items():
        if is_whitelisted(name, whitelist):
            yield settings.start(f"mirror/{name}", records, target.topic(name).append)


class TopicMirror:
    """Replicates whitelisted topics from the earliest offset, including topics created later."""

    def __init__(
        self,
        source: TopicStore,
        target: TopicStore,
        whitelist: str,
        settings: StreamSettings,
    ):
        self._source, self._target = source, target
        self._whitelist = whitelist
        self._settings = settings
        self._copies: dict[str, StreamingQuery] = {}

    def discover(self) -> Iterator[StreamingQuery]:
        """Lazily start and yield queries for topics that are not yet being replicated.

        Stores that can list their topics use one query per topic. Kafka uses a single query with a
        pattern subscription, which discovers new topics automatically.
        """
        for name in sorted(self._wanted() - self._copies.keys()):
            if name == _ALL_MATCHING:
                pattern = "|".join(
                    f"(?:{entry})" for entry in _parse_whitelist(self._whitelist)
                )
                records = self._source.stream_matching(pattern)
                handler = self._copy_by_topic
            else:
                records = self._source.topic(name).stream()
                handler = self._target.topic(name).append
            self._copies[name] = self._settings.start(
                f"mirror/{name}", records, handler
            )
            yield self._copies[name]

    def run(self, stop_event: threading.Event | None = None) -> None:
        """Replicate until ``stop_event`` is set or, with no trigger interval, until caught up."""
        run_jobs(
            self.discover(),
            stop_event,
            more=self.discover if self._settings.interval else None,
        )

    @contextmanager
    def running(self) -> Iterator[Callable[[], None]]:
        """Run the mirror in a background thread and yield a function that waits for catch-up."""
        stop_event = threading.Event()
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(self.run, stop_event)

            def await_replication() -> None:
                while not future.done() and any(
                    n not in self._copies for n in self._wanted()
                ):
                    wait([future], timeout=0.1)
                for query in list(self._copies.values()):
                    query.processAllAvailable()

            try:
                yield await_replication
            finally:
                stop_event.set()
                future.result()

    def _wanted(self) -> set[str]:
        source_topics = self._source.names()
        if source_topics is None:
            return {_ALL_MATCHING}
        literal_topics = (
            entry
            for entry in _parse_whitelist(self._whitelist)
            if re.fullmatch(r"[\w-]+", entry)
        )
        return {
            *literal_topics,
            *(name for name in source_topics if is_whitelisted(name, self._whitelist)),
        }

    def _copy_by_topic(self, records: DataFrame, label: str) -> None:
        staging = create_scratch_folder(records.sparkSession, "mirrored")
        staged_df = write_table(records, staging, partition_by=["topic"])
        for (name,) in staged_df.select("topic").distinct().collect():
            self._target.topic(name).append(
                staged_df.filter(col("topic") == name), label
            )
