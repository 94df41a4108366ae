"""Generate alert events from a stream of metric samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import DAY, shift_timestamp
from tillstream.monitoring.alerts import TARGET_KEY, AlertRule, alert_events
from tillstream.sources.storage import Location, materialize_with_metrics
from tillstream.streaming.revisions import IncrementalResultJob
from tillstream.streaming.runner import StreamSettings

_TARGET_SCHEMA = "site string, instance string, labels string"


class AlertEvents(IncrementalResultJob):
    """Incrementally compute firing, reminder and resolved events per target.

    Each batch recomputes from just after a target's last healthy sample, so ongoing outages carry
    across batches. A late sample that splits an outage retracts events that are no longer valid.
    """

    event_schema = f"{_TARGET_SCHEMA}, scraped_at timestamp, down boolean"
    result_schema = (
        f"{_TARGET_SCHEMA}, event_at timestamp, status string, active_at timestamp"
    )
    group = TARGET_KEY
    event_time = "scraped_at"
    result_time = "event_at"

    def __init__(self, location: Location, rule: AlertRule = AlertRule()):
        super().__init__(location)
        self._rule = rule

    def start(self, samples: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return settings.start("alert_events", self._rule.checks(samples), self.load)

    def compute(self, events: DataFrame) -> DataFrame:
        return alert_events(events, self._rule)

    def restart_points(
        self, affected_groups: DataFrame, min_event_time: Column
    ) -> DataFrame:
        # A one-day lookback almost always finds a healthy sample and avoids scanning older files.
        is_recent = col("scraped_at") >= shift_timestamp(min_event_time, -DAY)
        points, metrics = materialize_with_metrics(
            self._after_last_healthy(affected_groups, is_recent),
            "healthy",
            all=bool_and("found"),
        )
        return (
            points
            if metrics["all"]
            else self._after_last_healthy(affected_groups, lit(True))
        )

    def _after_last_healthy(
        self, affected_groups: DataFrame, history_filter: Column
    ) -> DataFrame:
        ts = col("scraped_at")
        last_healthy_micros = F.max(
            when(~col("down") & (ts < col("since")), unix_micros(ts))
        )
        history = (
            self._events.read()
            .filter(history_filter)
            .join(affected_groups, list(TARGET_KEY))
        )
        return history.groupBy(*TARGET_KEY).agg(
            coalesce(timestamp_micros(last_healthy_micros + 1), F.min(ts)).alias(
                "since"
            ),
            last_healthy_micros.isNotNull().alias("found"),
        )
