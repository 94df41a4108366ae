"""Parsing, active user estimates and throttling for recommendation requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_union_agg,
    sequence,
    struct,
    when,
)

from tillstream.functions.payloads import (
    RECOMMENDATION_ACTION,
    parse_payloads,
    request_fields,
)
from tillstream.functions.sketches import estimate_distinct_count, build_distinct_sketch
from tillstream.functions.text import is_filled
from tillstream.functions.times import MINUTE, utc_date
from tillstream.operators.spacing import throttle_events
from tillstream.operators.timeline import Timeline
from tillstream.sources.tables import LOG_ORDER

THROTTLE_INTERVAL = MINUTE


def parse_requests(records: DataFrame) -> DataFrame:
    """Return the log position and ``login`` of each recommendation request, including replays."""
    events = parse_payloads(records, request_fields)
    requests = events.filter(
        is_filled("login") & (col("action") == RECOMMENDATION_ACTION)
    )
    return requests.select(*LOG_ORDER, "login")


def estimate_active_users(requests: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users for each day with requests."""
    daily_sketches = requests.groupBy(utc_date("logged_at").alias("day")).agg(
        count("*").alias("requests"), build_distinct_sketch("login").alias("sketch")
    )
    is_same_day = col("day") == col("log_date")
    return (
        daily_sketches.withColumn(
            "log_date", explode(sequence("day", date_add("day", 6)))
        )
        .groupBy("log_date")
        .agg(
            F.max(when(is_same_day, col("requests"))).alias("requests"),
            F.max(when(is_same_day, estimate_distinct_count("sketch"))).alias(
                "users_1d"
            ),
            estimate_distinct_count(hll_union_agg("sketch")).alias("users_7d"),
        )
        .filter(col("requests").isNotNull())
    )


def throttle(requests: DataFrame, interval: timedelta = THROTTLE_INTERVAL) -> DataFrame:
    """Keep one request per user per ``interval``, with a count of those it ``suppressed``."""
    window_starts = throttle_events(requests, ["login"], "logged_at", interval)
    window_starts = window_starts.withColumn("opened_at", col("logged_at"))
    joined = Timeline.by_time(["login"], ["logged_at"]).asof_join(
        requests, window_starts, ["opened_at"]
    )
    windows = joined.groupBy("login", "opened_at").agg(
        F.min(struct(*LOG_ORDER)).alias("first"), (count("*") - 1).alias("suppressed")
    )
    return windows.select(
        "first.partition_no",
        "first.offset_no",
        "login",
        "first.logged_at",
        "suppressed",
    )
