"""Tests for document indexes, stored search responses and topic mirroring, on synthetic data."""

from __future__ import annotations

import re
from dataclasses import replace
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    record,
    rows,
)
from tillstream.functions.payloads import product_fields
from tillstream.operators import partitioning
from tillstream.search.mapping import infer_field_mapping
from tillstream.search.responses import flatten_hits, shown_hits
from tillstream.sources.tables import RECORD_SCHEMA, SCHEMAS, stream_table
from tillstream.sources.topics import ParquetTopicStore
from tillstream.streaming.indexing import DocumentIndexes
from tillstream.streaming.mirror import TopicMirror
from tillstream.streaming.runner import await_queries

NESTED_PRICE_PAYLOAD = (
    '{"id":"a","price":{"x":{"k":1,"k":2},"name":"inner"},"name":"n","category":"c"}'
)


def test_load_writes_batch_once_and_upserts_documents(spark, folder):
    indexes = DocumentIndexes(folder)
    batch = [
        record(0, "{}"),
        record(0, "{}"),
        record(1, "broken"),
        record(0, "{}", topic="a b"),
    ]
    write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write
    ) as write_spy:
        indexes.load(create_df(spark, RECORD_SCHEMA, batch))
    indexes.load(
        create_df(spark, RECORD_SCHEMA, [record(0, '{"v":2}'), record(2, None)])
    )

    assert write_spy.call_count == 1 and folder.names() == ["indexes", "unreadable"]
    assert indexes.names() == ["a b", "orders"]
    assert_rows_equal(
        indexes.read("orders"), [("orders", "orders+0+0", '{"v":2}', None)]
    )
    assert_rows_equal(indexes.unreadable.read(), [("orders", "orders+0+1", b"broken")])


def test_backlog_is_fully_indexed_across_micro_batches(spark, folder, settings):
    backlog = create_df(spark, RECORD_SCHEMA, [record(n, "{}") for n in range(9)])
    backlog.repartition(3).write.parquet((folder / "order_log.parquet").path)
    indexes = DocumentIndexes(folder / "search")
    query = indexes.start([stream_table(spark, folder.path, "order_log", 1)], settings)
    await_queries(query)
    assert len(query.recentProgress) == 3 and indexes.read("orders").count() == 9


def test_large_batches_are_indexed_and_merged_in_small_tasks(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "TASK_BYTES", 4_000)
    indexes = DocumentIndexes(folder)
    for payload in ('{"v":1}', '{"v":2}'):
        indexes.load(
            create_df(
                spark, RECORD_SCHEMA, [record(n, payload) for n in range(1_000)] * 2
            )
        )

    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 2_000 and max(rows_per_file) < 100
    documents = indexes.read("orders")
    assert (
        max(count for _, count in rows(documents.groupBy(spark_partition_id()).count()))
        < 100
    )
    assert_rows_equal(
        documents, [("orders", f"orders+0+{n}", '{"v":2}', None) for n in range(1_000)]
    )


def test_deduplicates_within_partitions_before_shuffle(spark):
    duplicates = spark.range(5_000, numPartitions=2).select(
        lit(None).cast("int").alias("key"), "id"
    )
    with patch.object(
        partitioning, "spread", side_effect=partitioning.spread
    ) as spread_spy:
        deduped_df = partitioning.deduplicate_by_key(
            duplicates, ["key"], partitioning.TASK_BYTES + 1
        )
    assert (spread_spy.call_args.args[0].count(), deduped_df.count()) == (2, 1)


def test_field_mapping_scales_deduplication_partitions_with_log_size(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "TASK_BYTES", 2_000)
    partition_counts = []
    for count in (400, 1_600):
        records = [record(n, '{"v":1}' if n else '{"v":"a"}') for n in range(count)]
        mapping = infer_field_mapping(create_df(spark, RECORD_SCHEMA, records * 2))
        shuffles = re.findall(
            r"hashpartitioning\(.*offset_no.*, (\d+)\)", get_physical_plan(mapping)
        )
        partition_counts.append(min(map(int, shuffles)))
        assert_rows_equal(mapping, [("orders", "v", "text", count, count - 1)])
    assert partition_counts[0] >= 20 and partition_counts[1] >= 80


def test_invalid_price_does_not_affect_other_fields(spark):
    parsed_df = spark.range(1).select(
        product_fields(lit(NESTED_PRICE_PAYLOAD)).alias("product")
    )
    assert_rows_equal(
        parsed_df.select("product.*"), [(True, "a", "n", "c", None, None)]
    )


def test_flatten_hits_respects_json_types_and_precision(spark):
    elements = [
        r'"{\"_id\":\"invented\",\"_source\":{\"id\":\"x\"}}"',
        '{"_id":7,"_score":1e1,"_source":{"name":"1, \\"2\\":","price":1.00499999999999999999}}',
        '{"_score":"2","_source":{"price":"-3.005"}}',
        '{"_id":"z","_source":[],"_score":-1}',
        '{"_source":{"price":"1e2"}}',
        f'{{"_source":{NESTED_PRICE_PAYLOAD}}}',
    ]
    body = f'{{"hits":{{"hits":[{",".join(elements)}]}}}}'
    expected = [
        (None, None, None, None, None, None),
        ("7", 10.0, None, '1, "2":', None, Decimal("1.00")),
        (None, None, None, None, None, Decimal("-3.01")),
        ("z", -1.0, None, None, None, None),
        (None, None, None, None, None, None),
        (None, None, "a", "n", "c", None),
    ]
    hits = flatten_hits(
        create_df(spark, SCHEMAS["search_responses"], [(1, at(), body)])
    )
    assert_rows_equal(hits, [(1, n, *row, None) for n, row in enumerate(expected, 1)])


def test_shown_hits_keeps_hits_with_unknown_conversion(spark):
    body = '{"hits":{"hits":[{"_source":{"id":"a"}},{}]}}'
    responses = create_df(
        spark, SCHEMAS["search_responses"], [(n, at(5), body) for n in (1, 2, 3)]
    )
    calls = [
        (1, at(), 7, None, "search", "a", None),
        (2, at(), None, None, "search", "a", None),
        (4, at(minutes=30), 7, None, "order", "a", "1"),
    ]
    hits = shown_hits(responses, create_df(spark, SCHEMAS["client_calls"], calls))
    unknown = [(1, 2, None), (2, 1, None), (2, 2, None), (3, 1, None), (3, 2, None)]
    assert_rows_equal(
        hits.select("call_id", "position", "converted"), [(1, 1, True), *unknown]
    )


def test_mirror_discovers_new_topics_and_resumes_after_restart(
    spark, folder, topics, settings
):
    standby = ParquetTopicStore(folder / "standby")
    live_settings = replace(settings, interval="0 seconds")
    for offset in range(2):
        records = create_df(spark, RECORD_SCHEMA, [record(offset, None, partition=4)])
        with TopicMirror(
            topics, standby, "prod.*", live_settings
        ).running() as await_replication:
            for name in ("Products", f"prod-{offset}", "products"):
                topics.topic(name).append(records)
            await_replication()
    assert standby.names() == ["prod-0", "prod-1", "products"]
    replicated_df = standby.topic("products").read().select("partition_no", "offset_no")
    assert_rows_equal(replicated_df, [(4, 0), (4, 1)])


def test_mirror_subscribes_by_pattern_when_topics_cannot_be_listed(
    spark, folder, topics, settings
):
    patterns = []
    standby = ParquetTopicStore(folder / "standby")

    def stream_matching(pattern: str):
        patterns.append(pattern)
        return topics.topic("a1").stream().union(topics.topic("b").stream())

    for name in ("a1", "b"):
        topics.topic(name).append(create_df(spark, RECORD_SCHEMA, [record(0, name)]))
    cluster = SimpleNamespace(names=lambda: None, stream_matching=stream_matching)
    TopicMirror(cluster, standby, "a.*, b", settings).run()
    assert patterns == ["(?:a.*)|(?:b)"]
    for name in ("a1", "b"):
        assert_rows_equal(standby.topic(name).read(), [record(0, name, topic=name)])
