"""Ingest seller product files and shopper calls into their topics exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.catalog.uploads import publish_lines
from tillstream.shoppers.calls import submit_calls
from tillstream.sources.files import (
    stream_file_paths,
    split_numbered_lines,
    read_listed_files,
)
from tillstream.sources.storage import Location
from tillstream.sources.topics import Topic, TopicStore
from tillstream.streaming.runner import StreamSettings

FILES_PER_BATCH = 10_000


def start_file_ingest(
    source: Location, raw_topic: Topic, settings: StreamSettings
) -> StreamingQuery:
    """Publish the lines of a file, or of each file moved into a directory, to ``raw_topic``.

    Only file paths are streamed, so a large file can still be split across multiple tasks.
    """

    def publish_batch(files: DataFrame, label: str) -> None:
        paths = [row.path for row in files.collect()]
        if paths:
            publish_lines(read_listed_files(source.spark, paths), raw_topic, label)

    return settings.start(
        "ingest", stream_file_paths(source, FILES_PER_BATCH), publish_batch
    )


def start_table_ingest(
    files: DataFrame, raw_topic: Topic, settings: StreamSettings
) -> StreamingQuery:
    """Like ``start_file_ingest``, but for a stream with the ``catalog_files`` schema."""
    return settings.start(
        "table_ingest",
        split_numbered_lines(files),
        lambda lines, label: publish_lines(lines, raw_topic, label),
    )


def start_client_call_ingest(
    calls: DataFrame, topics: TopicStore, settings: StreamSettings
) -> StreamingQuery:
    """Publish the orders and recommendation requests from a stream of client calls."""
    return settings.start(
        "calls", calls, lambda df, label: submit_calls(df, topics, label)
    )
