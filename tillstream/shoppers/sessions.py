"""Sessionization of each terminal's calls by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillstream.functions.times import to_micros, micros_between, period_no
from tillstream.shoppers.calls import ORDER, RECOMMEND, SEARCH

SESSION_GAP = timedelta(minutes=30)
SESSION_SCHEMA = (
    "terminal_id bigint, started_at timestamp, ended_at timestamp, calls bigint, "
    "search_calls bigint, recommend_calls bigint, order_calls bigint"
)
_COUNTER_COLUMNS = ("calls", "search_calls", "recommend_calls", "order_calls")


def build_single_call_sessions(calls: DataFrame) -> DataFrame:
    """Build one session per call with a non-null ``terminal_id``."""
    command_counters = [
        col("command").eqNullSafe(command).cast("bigint").alias(f"{command}_calls")
        for command in (SEARCH, RECOMMEND, ORDER)
    ]
    return calls.filter(col("terminal_id").isNotNull()).select(
        "terminal_id",
        col("called_at").alias("started_at"),
        col("called_at").alias("ended_at"),
        lit(1).cast("bigint").alias("calls"),
        *command_counters,
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a terminal's sessions that overlap or are at most ``gap`` apart.

    Sessions starting in the same tumbling window of length ``gap`` always merge, so they are
    pre-aggregated before the shuffle. This leaves one row per window even for a busy terminal.
    """
    partial_sessions = _aggregate_sessions(sessions, period_no("started_at", gap))
    window = Window.partitionBy("terminal_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(prev_max_end, "started_at") > to_micros(gap)
    numbered = partial_sessions.withColumn("opens", is_new_session).withColumn(
        "session_no", count_if("opens").over(window)
    )
    return _aggregate_sessions(numbered, col("session_no"))


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    aggregated = sessions.groupBy("terminal_id", group_key.alias("group")).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS),
    )
    return aggregated.drop("group")
