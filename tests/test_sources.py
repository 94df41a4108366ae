"""Tests for stored tables, topics, file sources and scratch storage."""

from __future__ import annotations

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import assert_rows_equal, at, create_df, record, rows
from tillstream.session import PARQUET_SETTINGS, session_settings
from tillstream.sources import kafka
from tillstream.sources.files import read_line_files
from tillstream.sources.storage import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from tillstream.sources.stored import AppendTable, KeyedTable
from tillstream.sources.tables import RECORD_ID, RECORD_SCHEMA
from tillstream.sources.topics import decode_key_and_value, build_message_columns
from tillstream.streaming.runner import await_queries

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def pairs(spark):
    return lambda *data: create_df(spark, KEY_VALUE_SCHEMA, data)


def test_append_is_idempotent_per_label(folder, pairs):
    table = AppendTable(folder / "table", KEY_VALUE_SCHEMA)
    for label in ("batch-1", "batch-1", "batch-11"):
        table.append(pairs((label, 1)), label)
    assert_rows_equal(table.read(), [("batch-1", 1), ("batch-11", 1)])


def test_failed_write_is_not_visible_and_can_be_retried(spark, folder, pairs):
    table = AppendTable(folder / "table", KEY_VALUE_SCHEMA)
    failing_col = when(col("id") == 3, raise_error("lost")).otherwise(1).alias("value")
    with pytest.raises(SparkRuntimeException):
        table.append(
            spark.range(4, numPartitions=4).select(lit("a").alias("key"), failing_col),
            "one",
        )
    assert table.read().isEmpty()
    table.append(pairs(("b", 2)), "one")
    assert_rows_equal(table.read(), [("b", 2)])


def test_upserts_set_and_delete_keys_including_null(folder, pairs):
    table = KeyedTable(folder / "table", KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(pairs(("a", None), (None, 2)), replacing=pairs(("b", 1), (None, 1)))
    assert_rows_equal(table.read(), [("a", None), ("c", 1), (None, 2)])
    assert_rows_equal(
        table.lookup(pairs((None, 0), ("b", 0)).select("key")), [(None, 2)]
    )
    table.replace(pairs(("z", 9)))
    assert_rows_equal(table.read(), [("z", 9)])


def test_upserts_are_compacted_into_one_segment(folder, pairs, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FOLD_AFTER_SEGMENTS", 3)
    table = KeyedTable(folder / "table", KEY_VALUE_SCHEMA, ["key"])
    for batch_id in (0, 1, 2, 3, 0):
        table.upsert(pairs(("a", batch_id), (str(batch_id), 0)), f"load-{batch_id}")
    assert_rows_equal(table.read(), [("a", 3), *((key, 0) for key in "0123")])
    assert len({Path(file_uri).parent for file_uri in table.read().inputFiles()}) == 1


def test_published_messages_get_unique_increasing_offsets(spark, topics):
    topic = topics.topic("stats")
    for value in ("old", "new"):
        message_cols = build_message_columns(lit(value), key=col("id").cast("string"))
        topic.publish(spark.range(6, numPartitions=3).select(message_cols))
    assert topic.read().select(*RECORD_ID).distinct().count() == 12
    assert_rows_equal(
        topic.last_per_key().select(decode_key_and_value()),
        [(str(n), "new") for n in range(6)],
    )
    assert topics.names() == ["stats"]


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0])
def test_whole_file_and_split_reads_return_same_lines(
    spark, folder, tmp_path, whole_file_bytes
):
    long_file_lines = ["\ufefffirst", "", *(f"строка {n}" for n in range(400))]
    (tmp_path / "in" / "more files").mkdir(parents=True)
    (tmp_path / "in" / "long.json").write_bytes(
        "\r\n".join(long_file_lines).encode() + b"\n"
    )
    (tmp_path / "in" / "more files" / "short.json").write_bytes(b"a\rb\xff")
    (tmp_path / "in" / "packed.json.gz").write_bytes(
        gzip.compress("\ufeffc\r\nd".encode())
    )
    (tmp_path / "in" / "empty.json").touch()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_line_files(folder / "in", whole_file_bytes)
    expected = [
        *enumerate(long_file_lines, 1),
        (1, "a"),
        (2, "b\ufffd"),
        (1, "\ufeffc"),
        (2, "d"),
    ]
    assert_rows_equal(lines_df.select("line_no", "line_text"), expected)
    assert lines_df.select("file_id").distinct().count() == 3


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark, pairs):
    unscoped_df = materialize(pairs(("a", 1)), "outside")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "inside")
        (scoped_folder / "file").create_marker()
    assert scoped_folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_folder.exists()
    assert_rows_equal(unscoped_df, [("a", 1)])


def test_streams_write_timestamp_statistics_regardless_of_session_config(
    spark, topics, settings
):
    source = topics.topic("source")
    sink = topics.topic("copy")
    source.append(create_df(spark, RECORD_SCHEMA, [record(0, "a", at(5))]))
    with session_settings(spark, PARQUET_SETTINGS):
        spark.conf.unset(*PARQUET_SETTINGS)
        await_queries(settings.start("copy", source.stream(), sink.append))
    [file_uri] = sink.read().inputFiles()
    row_group = pq.read_metadata(urlparse(file_uri).path).row_group(0)
    assert row_group.column(
        sink.read().columns.index("logged_at")
    ).statistics.max == at(5)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_kafka_client_properties_appear_in_options_but_not_in_repr(spark):
    # The broker address and password are dummy values for this test.
    cluster = kafka.KafkaCluster(
        spark, "broker.invalid:9092", {"ssl.key.password": "made-up"}
    )
    topic = cluster.topic("orders")
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.ssl.key.password": "made-up",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }
    assert "made-up" not in repr(topic)
    assert (
        cluster.read_options("earliest", subscribePattern="a.*")["subscribePattern"]
        == "a.*"
    )


def test_records_round_trip_through_kafka_connector_schema(spark):
    input_record = record(
        5, b"\xff", at(1), 2, key=b"", headers=[("b", b"1"), ("a", None)]
    )
    records_df = create_df(spark, RECORD_SCHEMA, [input_record])
    broker_metadata = {"offset": 5, "topic": "orders", "timestamp": at(1)}
    kafka_df = kafka.to_kafka_rows(records_df).withColumns(
        {k: lit(v) for k, v in broker_metadata.items()}
    )
    assert rows(kafka.from_kafka_rows(kafka_df)) == rows(records_df)
