"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    try_divide,
)

from tillstream.operators.joins import LookupTable
from tillstream.operators.timeline import Timeline

_ACCURACY = 2_000
_MARGIN = 4 / _ACCURACY
_SLICES_PER_BRACKET = 4_096


def lower_median(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the exact median of each group, using the lower middle value for even counts.

    Approximate percentiles first bound the median. Values are clamped to these bounds, which
    preserves the median and collapses most of a group into two counts. A cumulative count, computed
    in slices, then locates the median among the remaining values. Keys and values must not be null.
    """
    values_df = df.select(*keys, value.alias(output_col))
    percentiles = percentile_approx(
        output_col, [0.5 - _MARGIN, 0.5 + _MARGIN], _ACCURACY
    )
    bounds_df = values_df.groupBy(*keys).agg(
        percentiles[0].alias("low"),
        percentiles[1].alias("high"),
        count("*").alias("total"),
    )
    low, high = col("low"), col("high")
    value_counts = (
        LookupTable.store(bounds_df, "brackets")
        .join_to(values_df, keys)
        .groupBy(
            *bounds_df.columns, least(greatest(output_col, low), high).alias(output_col)
        )
        .count()
    )

    slice_no = floor(
        try_divide(col(output_col) - low, high - low) * _SLICES_PER_BRACKET
    )
    cumulative_counts = Timeline(keys, [output_col], slice_no).running_sum(
        value_counts, up_to_here=col("count")
    )
    upper_half = cumulative_counts.filter(2 * col("up_to_here") >= col("total"))
    return upper_half.groupBy(*keys).agg(F.min(output_col).alias(output_col))
