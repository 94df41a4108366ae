"""Tests that skew-aware joins match a regular join and split hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, col, lit, repeat, spark_partition_id, when

from tests.support import assert_rows_equal, create_df, get_physical_plan, rows
from tillstream.operators.joins import LookupTable, SaltedDataFrame
from tillstream.session import session_settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [("1KB", "Broadcast"), ("10b", "SortMergeJoin")]
)
def test_lookup_join_matches_regular_join_for_each_strategy(
    spark, how, limit, strategy
):
    keys = [("hot", 1)] * 200 + [(None, 1)] * 100 + [("unknown", 1)] * 100
    keys += [(f"k{n}", n % 2) for n in range(100)]
    left_df = create_df(spark, "name string, kind int", keys).repartition(6)
    entries = [
        ("hot", 1, "a"),
        ("hot", 1, "b"),
        (None, 1, "c"),
        ("k1", 1, "d"),
        ("k2", 1, "e"),
    ]
    lookup_df = create_df(spark, "name string, kind bigint, value string", entries)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = LookupTable.store(lookup_df, "entries").join_to(
            left_df, ["name", "kind"], how
        )
    assert strategy in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, rows(left_df.join(lookup_df, ["name", "kind"], how)))


def test_lookup_table_reports_uncompressed_size(spark):
    compressible_df = spark.range(1_000).select(
        "id", array(repeat(lit("я"), 500)).alias("texts")
    )
    assert LookupTable.store(compressible_df, "texts").size > 1_000_000
    assert LookupTable.store(compressible_df.filter("id < 0"), "texts").size == 0


def test_salted_join_distributes_identical_hot_key_rows_across_partitions(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(20_000, numPartitions=16).select(key)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = SaltedDataFrame(df, ["key"]).join(
            df.groupBy("key").count().hint("merge")
        )
        partition_sizes = [
            n for _, n in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000
