"""Consumer lag, backlog and wait time metrics derived from committed offsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    unix_micros,
    when,
)

from tillstream.functions.times import HOUR, to_micros, utc_date
from tillstream.logs.health import PARTITION_KEY, offset_slice
from tillstream.operators.joins import LookupTable
from tillstream.operators.ranking import latest
from tillstream.operators.timeline import Timeline

COMMIT_ORDER = ("committed_at", "commit_id")
CONSUMER_KEY = ("group_name", *PARTITION_KEY)


def get_latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest offset per partition. After a rewind it may not be the highest."""
    latest_commits = latest(
        commits.filter(col("next_offset").isNotNull()), CONSUMER_KEY, COMMIT_ORDER
    )
    return latest_commits.select(*CONSUMER_KEY, "committed_at", "next_offset")


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the partition's end offset, the lag and a rewind flag as of each commit."""
    committed_offset = col("next_offset")
    commit_history = Timeline.by_time(CONSUMER_KEY, COMMIT_ORDER).previous(
        commits.filter(committed_offset.isNotNull()), position_before=committed_offset
    )
    # A null commit_id sorts first, so a commit's end offset includes records with its timestamp.
    events = commit_history.withColumnRenamed("committed_at", "logged_at").unionByName(
        records.groupBy(*PARTITION_KEY, "logged_at").agg(
            F.max("offset_no").alias("offset_no")
        ),
        allowMissingColumns=True,
    )
    with_end_offsets = Timeline.by_time(
        PARTITION_KEY, ["logged_at", "commit_id"]
    ).running_max(events, end_offset=col("offset_no") + 1)
    lag = col("end_offset") - committed_offset
    return with_end_offsets.filter(col("commit_id").isNotNull()).select(
        "commit_id",
        *CONSUMER_KEY,
        "end_offset",
        when(lag < 0, 0).otherwise(lag).alias("offsets_behind"),
        coalesce(committed_offset < col("position_before"), lit(False)).alias(
            "rewound"
        ),
    )


def compute_backlog(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer group's unread backlog for every partition of its topics.

    Unlike offset lag, this counts actual records and includes partitions for which the group has
    never committed an offset.
    """
    payload_bytes = coalesce(octet_length("payload"), lit(0)).alias("bytes")
    record_sizes = records.select(
        *PARTITION_KEY, "offset_no", "logged_at", payload_bytes
    ).distinct()
    committed_offsets = (
        commits.select("group_name", "topic")
        .distinct()
        .join(records.select(*PARTITION_KEY).distinct(), "topic")
        .join(get_latest_committed_offsets(commits), list(CONSUMER_KEY), "left")
    )
    consumers = LookupTable.store(committed_offsets, "consumers")
    backlog = (
        consumers.join_to(record_sizes, PARTITION_KEY)
        .filter(coalesce(col("offset_no") >= col("next_offset"), lit(True)))
        .groupBy(*CONSUMER_KEY)
        .agg(
            count("*").alias("unread_records"),
            F.sum("bytes").alias("unread_bytes"),
            F.min("logged_at").alias("oldest_unread_at"),
        )
    )
    joined = consumers.table.join(backlog, list(CONSUMER_KEY), "left")
    return joined.fillna(0, ["unread_records", "unread_bytes"])


def compute_wait_times(
    commits: DataFrame, records: DataFrame, slow_threshold: timedelta = HOUR
) -> DataFrame:
    """Aggregate the time from each record to the first commit past it, by group, topic and day.

    This measures how stale a consumer's output got, which offset lag cannot when traffic varies.
    """
    distinct_records = records.select(
        *PARTITION_KEY, "offset_no", "logged_at"
    ).distinct()
    groups = LookupTable.store(
        commits.select("group_name", "topic").distinct(), "groups"
    )
    # In descending offset order, the running max of negated timestamps gives the earliest commit.
    # A commit has a null logged_at, so it sorts after the still unread record at its next_offset.
    committed_offsets = commits.filter(col("next_offset").isNotNull()).select(
        *CONSUMER_KEY, col("next_offset").alias("offset_no"), "committed_at"
    )
    events = groups.join_to(distinct_records, ["topic"]).unionByName(
        committed_offsets, allowMissingColumns=True
    )
    descending_timeline = Timeline(
        CONSUMER_KEY, ["offset_no", "logged_at"], offset_slice()
    ).reversed()
    with_first_commit = descending_timeline.running_max(
        events, negated=-unix_micros("committed_at")
    )
    wait_micros = -col("negated") - unix_micros("logged_at")
    return (
        with_first_commit.filter(col("logged_at").isNotNull())
        .groupBy("group_name", "topic", utc_date("logged_at").alias("log_date"))
        .agg(
            count("*").alias("records"),
            count_if(wait_micros.isNull()).alias("unread_records"),
            count_if(wait_micros > to_micros(slow_threshold)).alias("slow_records"),
            avg(wait_micros / 1e6).alias("mean_wait_seconds"),
            F.max(wait_micros / 1e6).alias("longest_wait_seconds"),
        )
    )
