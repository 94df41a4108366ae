"""Streaming jobs for sessionization, search attribution and recommendation request throttling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import from_micros, shift_timestamp
from tillstream.shoppers.calls import (
    SEARCH_ATTRIBUTION_WINDOW,
    attribute_purchases_to_searches,
    get_purchases,
    searches,
)
from tillstream.shoppers.requests import THROTTLE_INTERVAL, parse_requests, throttle
from tillstream.shoppers.sessions import (
    SESSION_GAP,
    SESSION_SCHEMA,
    merge_sessions,
    build_single_call_sessions,
)
from tillstream.sources.storage import Location, materialize, materialize_with_metrics
from tillstream.sources.stored import KeyedTable
from tillstream.sources.tables import RECORD_ID
from tillstream.streaming.revisions import IncrementalResultJob
from tillstream.streaming.runner import StreamSettings


class ShoppingSessions:
    """Sessions per terminal. A late-arriving call can extend a stored session or merge two."""

    def __init__(self, location: Location):
        keys = ["terminal_id", "started_at"]
        self._table = KeyedTable(location, SESSION_SCHEMA, keys, sorted_by="ended_at")

    def read(self) -> DataFrame:
        return self._table.read()

    def start(self, calls: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return settings.start(
            "sessions", build_single_call_sessions(calls), self._merge
        )

    def _merge(self, call_sessions: DataFrame, label: str) -> None:
        if self._table.holds(label):
            return
        if self._table.is_new():
            self._table.upsert(merge_sessions(call_sessions), label)
            return
        new_sessions, metrics = materialize_with_metrics(
            merge_sessions(call_sessions),
            "sessions",
            reach=F.min(unix_micros(_session_merge_cutoff())),
        )
        cutoffs = new_sessions.groupBy("terminal_id").agg(
            F.min(_session_merge_cutoff()).alias("reach")
        )

        def filter_merge_candidates(versions: DataFrame) -> DataFrame:
            # A session's end time never decreases, so if one version matches, newer ones do too.
            recent_df = versions.filter(
                col("ended_at") >= from_micros(metrics["reach"])
            )
            joined_df = recent_df.join(cutoffs, "terminal_id")
            return joined_df.filter(col("ended_at") >= col("reach")).drop("reach")

        candidates = materialize(
            self._table.read_part(filter_merge_candidates), "near-sessions"
        )
        self._table.upsert(
            merge_sessions(new_sessions.unionByName(candidates)),
            label,
            replacing=candidates,
        )


def _session_merge_cutoff() -> Column:
    """Return the earliest end time a stored session can have and still merge with a new one."""
    return shift_timestamp("started_at", -SESSION_GAP)


class SearchAttribution(IncrementalResultJob):
    """Attributes purchases to searches, updating the attribution when a search arrives late."""

    _CALL = "terminal_id bigint, called_at timestamp, call_id bigint, product_id string"
    event_schema = f"{_CALL}, query_text string"
    result_schema = f"{_CALL}, search_call_id bigint, query_text string"
    group = ("terminal_id",)
    event_time = result_time = "called_at"
    result_id = ("call_id",)
    context = SEARCH_ATTRIBUTION_WINDOW

    def start(self, calls: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start attribution on the union of purchase and search events in ``calls``."""
        events = get_purchases(calls).unionByName(
            searches(calls), allowMissingColumns=True
        )
        return settings.start("search_attribution", events.drop("login"), self.load)

    def compute(self, events: DataFrame) -> DataFrame:
        is_purchase = col("product_id").isNotNull()
        purchases = events.filter(is_purchase).drop("query_text")
        return attribute_purchases_to_searches(purchases, events.filter(~is_purchase))


class RequestThrottle(IncrementalResultJob):
    """Rate-limits recommendation requests, forwarding at most one per user per minute."""

    event_schema = (
        "partition_no bigint, offset_no bigint, login string, logged_at timestamp"
    )
    result_schema = f"{event_schema}, suppressed bigint"
    group = ("login",)
    event_time = result_time = "logged_at"
    result_id = RECORD_ID

    def start(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return settings.start("request_throttle", parse_requests(records), self.load)

    def compute(self, events: DataFrame) -> DataFrame:
        return throttle(events.distinct())

    def restart_points(
        self, affected_groups: DataFrame, min_event_time: Column
    ) -> DataFrame:
        """Restart at the forwarded request whose throttle interval may cover the first new one."""
        is_recent = col("logged_at") > shift_timestamp(
            min_event_time, -THROTTLE_INTERVAL
        )
        forwarded_df = self._results.read_part(
            lambda versions: versions.filter(is_recent)
        )
        last_forwarded_at = F.max(
            when(col("logged_at") < col("since"), col("logged_at"))
        )
        grouped_by_user = affected_groups.join(forwarded_df, "login", "left").groupBy(
            "login"
        )
        return grouped_by_user.agg(
            coalesce(last_forwarded_at, F.min("since")).alias("since")
        )
