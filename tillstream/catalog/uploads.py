"""Process sellers' product files, given as rows from ``sources.files.split_numbered_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    size,
    struct,
    when,
)

from tillstream.catalog.listings import PRODUCT_ATTRIBUTES, PRODUCT_SCHEMA
from tillstream.functions.payloads import product_fields, with_fields
from tillstream.functions.text import is_filled
from tillstream.operators.joins import LookupTable
from tillstream.operators.ranking import latest
from tillstream.sources.storage import Location, materialize
from tillstream.sources.stored import KeyedTable
from tillstream.sources.topics import Topic, build_message_columns


def publish_lines(
    file_lines: DataFrame, topic: Topic, label: str | None = None
) -> None:
    """Publish each line unchanged as an unkeyed message with file ID and line number headers."""
    headers = {name: col(name) for name in ("file_id", "line_no")}
    topic.publish(
        file_lines.select(
            build_message_columns(col("line_text"), at=col("uploaded_at"), **headers)
        ),
        label,
    )


def _parse_lines(file_lines: DataFrame) -> DataFrame:
    # Repartition first so a very large file is not parsed by a single task.
    repartitioned = file_lines.repartition("file_id", "line_no")
    return with_fields(repartitioned, product_fields(col("line_text")))


def find_invalid_lines(file_lines: DataFrame) -> DataFrame:
    """Return non-blank lines that fail product validation, with all failed checks in ``faults``."""
    products = _parse_lines(file_lines.filter(col("line_text").rlike(r"[^ \t]")))
    products = materialize(products.drop("description"), "uploaded-products")
    duplicate_ids = (
        products.filter(is_filled("product_id"))
        .groupBy("file_id", "product_id")
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    checks = {
        "no_id": ~is_filled("product_id"),
        "no_name": ~is_filled("name"),
        "no_category": ~is_filled("category"),
        "bad_price": col("price").isNull() | (col("price") <= 0),
        "repeated_id": col("line_no") > col("first_line_no"),
    }
    failed_checks = array_compact(
        array(*(when(failed, code) for code, failed in checks.items()))
    )
    errors = when(col("readable"), failed_checks).otherwise(lit(["unreadable"]))
    return (
        LookupTable.store(duplicate_ids, "repeated-ids")
        .join_to(products, ["file_id", "product_id"], "left")
        .select("file_id", "line_no", "product_id", errors.alias("faults"), "line_text")
        .filter(size("faults") > 0)
    )


def catalog_table(location: Location) -> KeyedTable:
    """Return the catalog table at ``location``, keyed by ``product_id``."""
    return KeyedTable(location, PRODUCT_SCHEMA, ["product_id"])


def upsert_uploads(catalog: KeyedTable, file_lines: DataFrame) -> DataFrame:
    """Upsert the latest uploaded line per product; return the catalog with an ``outcome`` column.

    Only new or changed products are written.
    """
    products = _parse_lines(file_lines).filter(is_filled("product_id"))
    latest_uploads = latest(
        products, ["product_id"], ["uploaded_at", "file_id", "line_no"]
    )
    attributes = struct(*PRODUCT_ATTRIBUTES)
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored").eqNullSafe(attributes), "unchanged")
        .otherwise("updated")
    )
    existing = catalog.read().select("product_id", attributes.alias("stored"))
    with_outcome = latest_uploads.join(existing, "product_id", "left").select(
        "product_id", *PRODUCT_ATTRIBUTES, outcome.alias("outcome")
    )
    with_outcome = materialize(with_outcome, "uploads")
    changes = with_outcome.filter(col("outcome") != "unchanged").drop("outcome")
    catalog.upsert(changes)
    merged = catalog.read().join(
        with_outcome.select("product_id", "outcome"), "product_id", "left"
    )
    return merged.fillna({"outcome": "untouched"})
