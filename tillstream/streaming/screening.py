"""Filter the raw product topic against the banned list and publish the allowed records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat
from pyspark.sql.streaming import StreamingQuery

from tillstream.screening.lists import BannedLists
from tillstream.screening.screen import filter_allowed, filter_allowed_when_logged
from tillstream.sources.topics import Topic, headers
from tillstream.streaming.runner import StreamSettings

SCREENING_JOB = "screen"

# Returns the currently stored banned list versions. It must re-read them on every call: a reused
# DataFrame caches its file listing and file sizes, so it would miss or truncate an update.
VersionReader = Callable[[], DataFrame]


def start_screening(
    raw_df: DataFrame,
    products_topic: Topic,
    banned_lists: BannedLists,
    settings: StreamSettings,
) -> StreamingQuery:
    """Forward allowed records unchanged, using the latest banned list as of startup."""
    banned_lists.report_unloadable()
    banned_terms = banned_lists.newest
    return settings.start(
        SCREENING_JOB,
        raw_df,
        lambda df, label: products_topic.append(
            filter_allowed(df, banned_terms), label
        ),
    )


def start_reloading_screening(
    raw_df: DataFrame,
    products_topic: Topic,
    read_versions: VersionReader,
    settings: StreamSettings,
    by_logging_time: bool = True,
) -> StreamingQuery:
    """Screen records, reloading one snapshot of the banned list versions per micro-batch.

    With ``by_logging_time``, each record is checked against the version in effect when it was
    logged, so backlogs and restarts do not change the result. That version is recorded in a
    ``version_no`` header. Otherwise, the latest version at processing time is used.
    """
    cached_lists: BannedLists | None = None

    def screen_batch(batch_df: DataFrame, label: str) -> None:
        nonlocal cached_lists
        # Reload the terms and resend them to the executors only when the list has changed.
        current_lists = BannedLists(read_versions())
        if cached_lists is None or not current_lists.is_same_as(cached_lists):
            if cached_lists is not None:
                cached_lists.release()
            cached_lists = current_lists
            cached_lists.report_unloadable()
        if by_logging_time:
            version_header = headers(version_no=col("version_no"))
            merged_headers = concat(coalesce("headers", array()), version_header)
            allowed_df = filter_allowed_when_logged(batch_df, cached_lists).withColumn(
                "headers", merged_headers
            )
        else:
            allowed_df = filter_allowed(batch_df, cached_lists.newest)
        products_topic.append(allowed_df, label)

    return settings.start(SCREENING_JOB, raw_df, screen_batch)
