"""Incrementally maintain exact, order-dependent results over out-of-order events.

A watermark would drop late events, and per-key state would have to hold a key's full history in
one task, so events are persisted in a table instead. Each micro-batch uses regular batch operators
to recompute only the affected keys, starting from the latest point that it cannot affect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tillstream.functions.times import from_micros, shift_timestamp
from tillstream.sources.storage import Location, materialize, materialize_with_metrics
from tillstream.sources.stored import AppendTable, KeyedTable


class IncrementalResultJob(ABC):
    """Base class for jobs that incrementally update results per ``group`` as events arrive.

    Results are keyed by the ``group``, ``result_time`` and ``result_id`` columns. ``context`` is
    the lookback period of earlier events that a result can depend on, in addition to any lookback
    applied by ``restart_points``.
    """

    event_schema: ClassVar[str]
    result_schema: ClassVar[str]
    group: ClassVar[Sequence[str]]
    event_time: ClassVar[str]
    result_time: ClassVar[str]
    result_id: ClassVar[Sequence[str]] = ()
    context: ClassVar[timedelta] = timedelta(0)

    def __init__(self, location: Location):
        self._events = AppendTable(location / "events", self.event_schema)
        keys = [*self.group, self.result_time, *self.result_id]
        self._results = KeyedTable(
            location / "results", self.result_schema, keys, sorted_by=self.result_time
        )

    def read(self) -> DataFrame:
        """Return the current results."""
        return self._results.read()

    @abstractmethod
    def compute(self, events: DataFrame) -> DataFrame:
        """Compute results from ``events``, which may contain duplicates."""

    def restart_points(
        self, affected_groups: DataFrame, min_event_time: Column
    ) -> DataFrame:
        """Move each group's ``since`` back to a time from which it is safe to recompute.

        On input, ``since`` is the time of the group's earliest new event. ``min_event_time`` is the
        minimum across all groups, as a literal.
        """
        return affected_groups

    def load(self, events: DataFrame, label: str) -> None:
        """Ingest a batch of events. Reloading an already processed batch is a no-op."""
        if self._results.holds(label):
            return
        self._events.append(events, label)
        new_events = self._events.read_label(label)
        if self._results.is_new():
            self._results.upsert(self.compute(new_events), label)
        else:
            self._revise(new_events, label)

    def _revise(self, new_events: DataFrame, label: str) -> None:
        affected_groups = new_events.groupBy(*self.group).agg(
            F.min(self.event_time).alias("since")
        )
        min_since = F.min(unix_micros("since"))
        affected_groups, metrics = materialize_with_metrics(
            affected_groups, "touched", earliest=min_since
        )
        restart_df = self.restart_points(
            affected_groups, from_micros(metrics["earliest"])
        )
        restart_df, metrics = materialize_with_metrics(
            restart_df, "restarts", earliest=min_since
        )

        def filter_since_restart(
            df: DataFrame, time_col: str, lookback: timedelta = timedelta(0)
        ) -> DataFrame:
            # The literal predicate enables file skipping; the join then applies per-group cutoffs.
            recent_df = df.filter(
                col(time_col)
                >= shift_timestamp(from_micros(metrics["earliest"]), -lookback)
            )
            key_conditions = [
                recent_df[key].eqNullSafe(restart_df[key]) for key in self.group
            ]
            time_condition = recent_df[time_col] >= shift_timestamp(
                restart_df["since"], -lookback
            )
            return recent_df.join(
                restart_df, [*key_conditions, time_condition], "left_semi"
            )

        recomputed_df = self.compute(
            filter_since_restart(self._events.read(), self.event_time, self.context)
        )
        recomputed_df = materialize(
            filter_since_restart(recomputed_df, self.result_time), "revised"
        )
        stale_df = self._results.read_part(
            lambda df: filter_since_restart(df, self.result_time)
        )
        self._results.upsert(recomputed_df, label, replacing=stale_df)
