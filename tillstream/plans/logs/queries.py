"""Queries for topic health, standby replication and the end-to-end shop pipeline."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.logs import consumers, health, standby
from tillstream.plans.workspace import Workspace
from tillstream.sources.tables import RECORD_ID, read_table
from tillstream.sources.topics import (
    ORDER_STATS,
    ORDERS,
    PRODUCTS,
    PRODUCTS_RAW,
    RECOMMENDATIONS,
    ParquetTopicStore,
)
from tillstream.streaming.indexing import DocumentIndexes
from tillstream.streaming.mirror import DEFAULT_WHITELIST, TopicMirror, start_mirror
from tillstream.streaming.runner import run_jobs
from tillstream.streaming.shop import ShopPipeline
from tillstream.streaming.uploads import start_client_call_ingest, start_table_ingest

_CONTENT_COLUMNS = (*RECORD_ID, "logged_at", "msg_key", "payload")


def _read_all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("order_log", "product_log", "recommend_log")
    return reduce(
        DataFrame.union, (read_table(spark, data_dir, name) for name in table_names)
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for missing offsets, replays and out-of-order timestamps."""
    return health.audit_offsets(_read_all_logs(spark, data_dir))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput and partition skew for each topic."""
    return health.compute_hourly_throughput(_read_all_logs(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag at every offset commit."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return consumers.consumer_lag(commits, _read_all_logs(spark, data_dir))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's backlog in records and bytes, with the oldest unread timestamp."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return consumers.compute_backlog(commits, _read_all_logs(spark, data_dir))


def consumer_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum record wait time per consumer and day."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return consumers.compute_wait_times(commits, _read_all_logs(spark, data_dir))


def topic_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the whitelisted subset of four topics and return the standby store's records."""
    workspace = Workspace(spark, data_dir)
    source_streams = {
        ORDERS: workspace.stream("order_log"),
        PRODUCTS_RAW: workspace.stream("product_log"),
        RECOMMENDATIONS: workspace.stream("recommend_log"),
        PRODUCTS: workspace.screened_product_stream(),
    }
    target = ParquetTopicStore(workspace.folder / "standby")
    run_jobs(
        start_mirror(source_streams, target, DEFAULT_WHITELIST, workspace.settings)
    )
    mirrored_df = reduce(
        DataFrame.union, (target.topic(name).read() for name in source_streams)
    )
    return mirrored_df.select("topic", *_CONTENT_COLUMNS, "headers")


def mirror_topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize standby partitions after a running mirror discovers new topics by name pattern."""
    workspace = Workspace(spark, data_dir)
    source = workspace.topics
    target = ParquetTopicStore(workspace.folder / "standby")
    source.topic(PRODUCTS_RAW).append(workspace.table("product_log"), "initial")
    mirror_settings = replace(workspace.settings, interval="0 seconds")
    with TopicMirror(
        source, target, "products.*,orders.*", mirror_settings
    ).running() as await_replication:
        await_replication()
        source.topic(ORDERS).append(workspace.table("order_log"), "initial")
        source.topic(RECOMMENDATIONS).append(
            workspace.table("recommend_log"), "initial"
        )
        await_replication()
    mirrored_df = reduce(
        DataFrame.union, (target.topic(name).read() for name in source.names())
    )
    return standby.summarize_partitions(mirrored_df)


def mirror_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a stopped mirror from its committed offsets and return the order records it copies."""
    workspace = Workspace(spark, data_dir)
    source_df = workspace.table("order_log")
    offsets_table = standby.get_offsets_table(workspace.folder / "positions")
    offsets_table.replace(
        standby.get_committed_offsets(workspace.table("consumer_commits"))
    )
    target_topic = ParquetTopicStore(workspace.folder / "standby").topic(ORDERS)
    target_topic.append(
        standby.get_records_before_offsets(source_df, offsets_table.read())
    )
    return standby.catch_up(source_df, target_topic, offsets_table).select(
        *_CONTENT_COLUMNS
    )


def shop_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on uploads and client calls, and count the records in each output."""
    workspace = Workspace(spark, data_dir)
    topics = workspace.topics

    def start_ingest_queries() -> Iterator[StreamingQuery]:
        files = workspace.stream("catalog_files")
        raw_topic = topics.topic(PRODUCTS_RAW)
        yield start_table_ingest(files, raw_topic, workspace.settings)
        yield start_client_call_ingest(
            workspace.stream("client_calls"), topics, workspace.settings
        )

    standby_store = ParquetTopicStore(workspace.folder / "standby")
    indexes = DocumentIndexes(workspace.folder / "search")
    pipeline = ShopPipeline(
        topics,
        standby_store,
        indexes,
        lambda: workspace.table("banned_lists"),
        workspace.settings,
    )
    run_jobs(pipeline.start(start_ingest_queries()))

    outputs = {ORDER_STATS: topics.topic(ORDER_STATS).last_write()}
    for name in (PRODUCTS_RAW, PRODUCTS, ORDERS, RECOMMENDATIONS):
        outputs[name] = topics.topic(name).read()
    for name in (PRODUCTS, ORDERS):
        outputs[f"index_{name}"] = indexes.read(name)
        outputs[f"mirror_{name}"] = standby_store.topic(name).read()
    counts = (
        df.agg(lit(name).alias("output_name"), count("*").alias("records"))
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, counts)
