"""Orchestrate the shop's long-running streaming jobs over shared topics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.topics import (
    ORDER_STATS,
    ORDERS,
    PRODUCTS,
    PRODUCTS_RAW,
    TopicStore,
)
from tillstream.streaming.indexing import DocumentIndexes
from tillstream.streaming.mirror import DEFAULT_WHITELIST, TopicMirror
from tillstream.streaming.runner import StreamSettings
from tillstream.streaming.screening import VersionReader, start_reloading_screening
from tillstream.streaming.totals import start_topic_totals


@dataclass(frozen=True)
class ShopPipeline:
    """Screening, totals, index sink and mirror jobs, which communicate only through topics."""

    topics: TopicStore
    standby: TopicStore
    indexes: DocumentIndexes
    read_list_versions: VersionReader
    settings: StreamSettings

    def start(
        self, ingest_queries: Iterable[StreamingQuery] = ()
    ) -> Iterator[StreamingQuery]:
        """Start the queries lazily as the iterator is consumed, for example by ``run_jobs``.

        ``ingest_queries`` populate the input topics and are run and stopped with the other queries.
        """
        started_queries = []
        for query in ingest_queries:
            started_queries.append(query)
            yield query
        for query in started_queries:
            self.settings.let_finish(query)
        yield self._start_totals()
        screening_query = self._start_screen()
        yield screening_query
        self.settings.let_finish(screening_query)
        yield self._start_index_sink()
        yield from TopicMirror(
            self.topics, self.standby, DEFAULT_WHITELIST, self.settings
        ).discover()

    def _start_screen(self) -> StreamingQuery:
        raw_topic = self.topics.topic(PRODUCTS_RAW)
        products_topic = self.topics.topic(PRODUCTS)
        return start_reloading_screening(
            raw_topic.stream(),
            products_topic,
            self.read_list_versions,
            self.settings,
            by_logging_time=False,
        )

    def _start_totals(self) -> StreamingQuery:
        orders_topic = self.topics.topic(ORDERS)
        stats_topic = self.topics.topic(ORDER_STATS)
        return start_topic_totals(orders_topic, stats_topic, self.settings, "earliest")

    def _start_index_sink(self) -> StreamingQuery:
        streams = [self.topics.topic(name).stream() for name in (PRODUCTS, ORDERS)]
        return self.indexes.start(streams, self.settings)
