"""Queries for catalog uploads, the live catalog and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.catalog.categories import predict_categories
from tillstream.catalog.listings import (
    PRODUCT_ATTRIBUTES,
    current_listings,
    build_price_history,
)
from tillstream.catalog.uploads import (
    catalog_table,
    find_invalid_lines,
    upsert_uploads,
    publish_lines,
)
from tillstream.functions.text import tokens
from tillstream.plans.workspace import TRAINING_END, Workspace
from tillstream.sources.files import split_numbered_lines
from tillstream.sources.storage import write_table
from tillstream.sources.tables import read_table
from tillstream.sources.topics import PRODUCTS_RAW, decode_key_and_value, number_header
from tillstream.streaming.catalog import LiveCatalog
from tillstream.streaming.indexing import DocumentIndexes
from tillstream.streaming.runner import await_queries
from tillstream.streaming.uploads import start_table_ingest

_SOURCE_LINE_KEY = ("file_id", "line_no")


def catalog_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each uploaded line unchanged to the raw product topic and return its records."""
    workspace = Workspace(spark, data_dir)
    raw_topic = workspace.topics.topic(PRODUCTS_RAW)
    publish_lines(split_numbered_lines(workspace.table("catalog_files")), raw_topic)
    return raw_topic.read().select(
        *map(number_header, _SOURCE_LINE_KEY), "topic", *decode_key_and_value()
    )


def catalog_files_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, screen and index the uploaded files, then return the product index."""
    workspace = Workspace(spark, data_dir)
    raw_topic = workspace.topics.topic(PRODUCTS_RAW)
    await_queries(
        start_table_ingest(
            workspace.stream("catalog_files"), raw_topic, workspace.settings
        )
    )
    products_topic = workspace.screen(raw_topic.stream())
    indexes = DocumentIndexes(workspace.folder / "search")
    await_queries(indexes.start([products_topic.stream()], workspace.settings))
    return indexes.products().select(
        *map(number_header, _SOURCE_LINE_KEY),
        "product_id",
        *PRODUCT_ATTRIBUTES,
        tokens("name").alias("name_tokens"),
    )


def catalog_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reject table of uploaded lines that fail product schema validation."""
    workspace = Workspace(spark, data_dir)
    invalid_lines = find_invalid_lines(
        split_numbered_lines(workspace.table("catalog_files"))
    )
    return write_table(invalid_lines, workspace.folder / "rejects")


def catalog_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploads into the stored catalog and return it with each product's merge outcome."""
    workspace = Workspace(spark, data_dir)
    catalog = catalog_table(workspace.folder / "catalog")
    current_df = current_listings(workspace.table("product_log"))
    catalog.replace(current_df.select("product_id", *PRODUCT_ATTRIBUTES))
    return upsert_uploads(
        catalog, split_numbered_lines(workspace.table("catalog_files"))
    )


def catalog_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the screened product stream and return the latest version of each product."""
    workspace = Workspace(spark, data_dir)
    catalog = LiveCatalog(workspace.folder / "catalog")
    await_queries(
        catalog.start(workspace.screened_product_stream(), workspace.settings)
    )
    return catalog.read()


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals."""
    return build_price_history(read_table(spark, data_dir, "product_log"))


def category_fill_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each new or uncategorized product from its text."""
    catalog = current_listings(read_table(spark, data_dir, "product_log"))
    return predict_categories(catalog, TRAINING_END)
