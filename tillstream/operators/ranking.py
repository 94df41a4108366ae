"""Top-k rows per group and global ranking."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from tillstream.sources.storage import materialize

_RANKS_PER_PAGE = 4_096


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, ranked from 1.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so even a hot
    key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row of each group according to the ``order_by`` columns."""
    return top_k(df, keys, [desc(name) for name in order_by], 1, "_newest").drop(
        "_newest"
    )


def global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Number all rows from 1 by ``order_by`` without shuffling them into a single partition.

    Range partitions are numbered in parallel, then offset by the row counts of preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.withColumns(id_cols), "ranks")
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.count("*"), F.max("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, max_row_id), last_rank in zip(
        partition_stats, accumulate(row[1] for row in partition_stats)
    ):
        offsets[partition_id] = last_rank - max_row_id
    offset = lit(offsets).cast("array<bigint>")[col("_range")]
    return indexed_df.withColumn(rank_col, col("_serial") + offset).drop(*id_cols)


def explode_rank_range(
    df: DataFrame, first_rank: Column, count: Column, rank_col: str = "rank"
) -> DataFrame:
    """Explode each row into ``count`` ranks starting at ``first_rank``, to join with ranked rows.

    Long ranges are split into pages, which are repartitioned across tasks before being exploded.
    """
    page_starts = sequence(first_rank, col("_last"), lit(_RANKS_PER_PAGE))
    page_ranks = sequence("_start", least(col("_start") + _RANKS_PER_PAGE - 1, "_last"))
    return (
        df.filter(count > 0)
        .withColumn("_last", first_rank + count - 1)
        .withColumn("_start", explode(page_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
        )
        .select(*df.columns, explode(page_ranks).alias(rank_col))
    )
