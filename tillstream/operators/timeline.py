"""Window functions and as-of joins that avoid shuffling a key's full history to one task.

A key's rows are split into consecutive *slices*, such as 15-minute intervals. Each slice is
aggregated to one summary row. A window over these summaries computes the state carried over from
earlier slices, which is prepended to each slice as a seed row. The result equals a plain window
over the key, but the largest window partition is a single slice. The input is read twice, so
materialize it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillstream.functions.times import MINUTE, period_no

SLICE_LENGTH = 15 * MINUTE

_SLICE_COLUMN = "_slice"
_SEED_COLUMN = "_seed"


@dataclass(frozen=True)
class Timeline:
    """A window over ``keys`` sorted by ``order``, in which ``slice_no`` must be non-decreasing."""

    keys: Sequence[str]
    order: Sequence[str]
    slice_no: Column
    backwards: bool = False

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        order_by: Sequence[str],
        slice_length: timedelta = SLICE_LENGTH,
    ) -> Timeline:
        """Create a timeline sliced into fixed intervals; ``order_by`` must start with a timestamp."""
        return cls(keys, order_by, period_no(order_by[0], slice_length))

    def reversed(self) -> Timeline:
        """Return this timeline in reverse sort order, swapping preceding and following rows."""
        return replace(self, backwards=not self.backwards)

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value lagged by one row; null for a key's first row."""
        return self._scan(
            df,
            values,
            summary=lambda value: self._last_by(value, self._position()),
            scan=lambda value, window, _: lag(value).over(window),
            include_current=False,
        )

    def last_known(self, df: DataFrame, **values: Column) -> DataFrame:
        """Forward-fill each value with its last non-null value, including the current row."""
        return self._scan(
            df,
            values,
            summary=lambda value: self._last_by(
                value, when(value.isNotNull(), self._position())
            ),
            scan=_make_running_aggregate(lambda value: last(value, ignorenulls=True)),
            include_current=True,
        )

    def running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the sum of each value up to and including the current row."""
        return self._scan(
            df, values, F.sum, _make_running_aggregate(F.sum), include_current=True
        )

    def running_max(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the maximum of each value up to and including the current row."""
        return self._scan(
            df, values, F.max, _make_running_aggregate(F.max), include_current=True
        )

    def max_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the maximum of each value over the rows before the current one."""
        return self._scan(
            df, values, F.max, _make_running_aggregate(F.max), include_current=False
        )

    def asof_join(
        self,
        left: DataFrame,
        right: DataFrame,
        value_cols: Sequence[str],
        tiebreak: Sequence[str] = (),
        strict: bool = False,
    ) -> DataFrame:
        """Add to each left row the ``value_cols`` of its key's latest right row at or before it.

        Both sides must have the key and order columns. ``tiebreak`` lists additional right columns
        that break ties between right rows. With ``strict``, exact matches on the order columns are
        excluded. The added columns are null for unmatched rows.
        """
        tagged_left = left.withColumn("_side", lit(0))
        tagged_right = right.select(
            *self.keys,
            *self.order,
            lit(-1 if strict == self.backwards else 1).alias("_side"),
            struct(*tiebreak or [lit(0)]).alias("_tiebreak"),
            struct(*value_cols).alias("_match"),
        )
        filled_df = replace(self, order=[*self.order, "_side", "_tiebreak"]).last_known(
            tagged_left.unionByName(tagged_right, allowMissingColumns=True),
            _match=col("_match"),
        )
        return filled_df.filter(col("_side") == 0).select(*left.columns, "_match.*")

    def _position(self) -> Column:
        return col(self.order[0]) if len(self.order) == 1 else struct(*self.order)

    def _last_by(self, value: Column, sort_key: Column) -> Column:
        return min_by(value, sort_key) if self.backwards else max_by(value, sort_key)

    def _sorted(self, *names: str) -> list[Column]:
        return [desc(name) if self.backwards else asc(name) for name in names]

    def _scan(
        self,
        df: DataFrame,
        values: dict[str, Column],
        summary: Callable[[Column], Column],
        scan: Callable[[Column, WindowSpec, bool], Column],
        include_current: bool,
    ) -> DataFrame:
        columns = {name: col(name) for name in values}
        df = df.withColumns({_SLICE_COLUMN: self.slice_no, **values})

        key_window = Window.partitionBy(*self.keys).orderBy(
            *self._sorted(_SLICE_COLUMN)
        )
        seed_df = (
            df.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(summary(value).alias(name) for name, value in columns.items()))
            .withColumns(
                {
                    name: scan(value, key_window, False)
                    for name, value in columns.items()
                }
            )
            .filter(reduce(or_, (value.isNotNull() for value in columns.values())))
            .withColumn(_SEED_COLUMN, lit(True))
        )

        seed_first_order = [desc(_SEED_COLUMN), *self._sorted(*self.order)]
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *seed_first_order
        )
        window_exprs = {
            name: scan(value, slice_window, include_current)
            for name, value in columns.items()
        }
        return (
            df.unionByName(seed_df, allowMissingColumns=True)
            .withColumns(window_exprs)
            .filter(col(_SEED_COLUMN).isNull())
            .drop(_SLICE_COLUMN, _SEED_COLUMN)
        )


def _make_running_aggregate(
    agg_func: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec, bool], Column]:
    def scan(value: Column, window: WindowSpec, include_current: bool) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        return agg_func(value).over(frame)

    return scan
