"""Parse and validate raw order records into typed orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_seconds, when

from tillstream.functions.payloads import order_fields, parse_payloads
from tillstream.functions.text import is_filled
from tillstream.sources.storage import Location, cached, write_table
from tillstream.sources.tables import RECORD_ID

# The last second of the year 2099. Client timestamps after this, or before 1970, are invalid.
MAX_VALID_EPOCH_SECONDS = 4_102_444_799
ORDER_COLUMNS = ("product_id", "quantity", "ordered_at", "logged_at")
ORDER_SCHEMA = (
    "partition_no bigint, offset_no bigint, product_id string, quantity int, "
    "ordered_at timestamp, logged_at timestamp"
)


def parse_orders(records: DataFrame) -> DataFrame:
    """Add ``readable`` and the payload's productId, quantity and timestamp; no row is dropped."""
    return parse_payloads(records, order_fields)


def validate_orders(records: DataFrame) -> DataFrame:
    """Add the typed ``ORDER_COLUMNS`` and a rejection ``reason``, which is null for valid rows."""
    is_valid_timestamp = col("timestamp").between(0, MAX_VALID_EPOCH_SECONDS)
    typed_columns = {
        "product_id": col("productId"),
        "ordered_at": when(is_valid_timestamp, timestamp_seconds("timestamp")),
    }
    return (
        parse_orders(records)
        .withColumns(typed_columns)
        .withColumn("reason", _rejection_reason())
    )


def _rejection_reason() -> Column:
    return (
        when(col("payload").isNull(), "no_payload")
        .when(~col("readable"), "unreadable")
        .when(~is_filled("product_id"), "no_product")
        .when(col("quantity").isNull(), "bad_quantity")
        .when(col("ordered_at").isNull(), "bad_time")
    )


def get_valid_order_rows(records: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a product, a quantity and a valid timestamp, including replayed records.

    Selects the record ID and the requested ``ORDER_COLUMNS`` (all of them by default).
    """
    valid_df = validate_orders(records).filter(col("reason").isNull())
    return valid_df.select(*RECORD_ID, *(columns or ORDER_COLUMNS))


def complete_orders(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate ``get_valid_order_rows``. Select fewer columns to reduce the shuffle size."""
    return get_valid_order_rows(records, *columns).distinct()


def quarantine(
    records: DataFrame, accepted_location: Location, rejected_location: Location
) -> DataFrame:
    """Write valid and invalid records to two new tables; return the invalid ones with a reason."""
    reason = col("reason")
    rejected_payload = when(reason.isNotNull(), col("payload")).alias("payload")
    validated_df = (
        validate_orders(records)
        .select(*RECORD_ID, *ORDER_COLUMNS, rejected_payload, reason)
        .distinct()
    )
    with cached(validated_df):
        write_table(
            validated_df.filter(reason.isNull()).select(*RECORD_ID, *ORDER_COLUMNS),
            accepted_location,
        )
        invalid_df = validated_df.filter(reason.isNotNull())
        return write_table(
            invalid_df.select(*RECORD_ID, "logged_at", "payload", "reason"),
            rejected_location,
        )
