"""Rate limiting: keep an event only if enough time has passed since the last *kept* event."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.functions.times import (
    to_micros,
    micros_between,
    period_no,
    shift_timestamp,
)
from tillstream.sources.storage import materialize_with_metrics

_GAPS_PER_SLICE = 32


def throttle_events(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Keep each key's first timestamp, then each next one at least ``gap`` after the last kept.

    Each decision depends on the previous one, so pointer jumping is used to avoid processing a
    whole key in one task. Each timestamp points to the one that would be kept next, and pointers
    are doubled until none remain, taking log2(longest chain) iterations. A timestamp after at least
    ``gap`` of inactivity is always kept and starts a new chain, so most chains end immediately.
    Keys must not be null.
    """
    keys = list(keys)
    is_resolved = col("kept") & col("jump").isNull()
    is_pending = col("kept") & col("jump").isNotNull()
    pointers = _build_successor_pointers(
        events.select(*keys, time_col).distinct(), keys, time_col, gap
    )
    resolved_dfs = []
    while True:
        pointers, metrics = materialize_with_metrics(
            pointers, "spacing", open=count_if(is_pending)
        )
        resolved_dfs.append(pointers.filter(is_resolved).select(*keys, time_col))
        if not metrics["open"]:
            return reduce(DataFrame.union, resolved_dfs)
        pointers = _double_pointers(pointers.filter(~is_resolved), keys, time_col)


def _build_successor_pointers(
    timestamps: DataFrame, keys: list[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Mark the timestamps that start a chain as ``kept``, and link each row to its successor."""
    slice_length = gap * _GAPS_PER_SLICE
    # A timestamp affects rows up to one gap ahead and two gaps back, so slices overlap by that much.
    slice_bounds = [
        period_no(shift_timestamp(time_col, offset), slice_length)
        for offset in (-2 * gap, gap)
    ]
    slice_window = Window.partitionBy(*keys, "slice")
    idle_micros = micros_between(
        lag(time_col).over(slice_window.orderBy(time_col)), time_col
    )
    flagged_df = timestamps.withColumn(
        "slice", explode(sequence(*slice_bounds))
    ).withColumn("kept", coalesce(idle_micros >= to_micros(gap), lit(True)))

    # Add a probe row one gap ahead; in descending order, the last real row before it is the successor.
    is_probe = col("probe")
    sort_time = when(is_probe, shift_timestamp(time_col, gap)).otherwise(col(time_col))
    descending_window = slice_window.orderBy(sort_time.desc(), is_probe).rowsBetween(
        Window.unboundedPreceding, 0
    )
    successor = last(when(~is_probe, struct(time_col, "kept")), ignorenulls=True).over(
        descending_window
    )
    successor_time = when(~col("successor.kept"), col("successor")[time_col])
    return (
        flagged_df.withColumn("probe", explode(lit([False, True])))
        .withColumn("successor", successor)
        .filter(is_probe & (col("slice") == period_no(time_col, slice_length)))
        .select(*keys, time_col, "kept", successor_time.alias("jump"))
    )


def _double_pointers(pointers: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Propagate ``kept`` along pointers, double them, and drop rows neither kept nor referenced."""
    edges = pointers.filter(col("jump").isNotNull())
    targets = edges.groupBy(*keys, col("jump").alias(time_col)).agg(
        F.max("kept").alias("reached")
    )
    next_hops = edges.select(
        *keys, col("jump").alias("further"), col(time_col).alias("jump")
    )
    is_kept = col("kept") | col("reached")
    return (
        pointers.join(targets, [*keys, time_col], "left")
        .filter(is_kept.isNotNull())
        .join(next_hops, [*keys, "jump"], "left")
        .select(*keys, time_col, is_kept.alias("kept"), col("further").alias("jump"))
    )
