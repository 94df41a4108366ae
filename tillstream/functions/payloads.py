"""Parse and serialize the JSON payloads of the shop's topics.

A payload is *readable* if it starts with a well-formed JSON object. All fields of an unreadable
payload are null; in a readable one, a type mismatch nulls only the affected field.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    struct,
    to_json,
    transform,
    unix_seconds,
    when,
)

from tillstream.functions.text import as_text

# Schemas of the three payload types, and the action that identifies a recommendation request.
ORDER_FIELDS = "productId string, quantity int, timestamp bigint"
PRODUCT_FIELDS = (
    "id string, name string, category string, price string, description string"
)
REQUEST_FIELDS = "user string, action string"
RECOMMENDATION_ACTION = "recommendation_request"

# Parse numbers as variants first, because the parser is very slow to report a type mismatch.
_VARIANT_ORDER_FIELDS = "productId string, quantity variant, timestamp variant"
_VARIANT_PRODUCT_FIELDS = PRODUCT_FIELDS.replace("price string", "price variant")
_CORRUPT_RECORD_COLUMN = "_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_CANONICAL_ORDER_PATTERN = (
    r'\A\{"productId":"[^"\\\x00-\x1f]*+",'
    r'"quantity":-?(?:0|[1-9]\d{0,8}),'
    r'"timestamp":(?:0|[1-9]\d{0,17})\}\z'
)


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct, such as the result of ``order_fields``, as top-level columns.

    Uses a single-row generator to block Catalyst's predicate pushdown, so each payload is parsed
    once regardless of how many fields downstream filters reference.
    """
    return df.withColumn("_fields", fields).select(
        *df.columns, inline(array("_fields"))
    )


def parse_payloads(
    records_df: DataFrame, fields: Callable[[Column], Column]
) -> DataFrame:
    """Parse each payload with ``fields`` and add the results as columns, keeping all rows."""
    decoded_df = records_df.withColumn("_payload", as_text("payload"))
    return with_fields(decoded_df, _get_cached_payload_expr(fields)).drop("_payload")


@cache
def _get_cached_payload_expr(fields: Callable[[Column], Column]) -> Column:
    """Return the parse expression, cached because building it costs more than a small batch."""
    return fields(col("_payload"))


def is_plain_order(text: Column) -> Column:
    """Check for the shop client's canonical order format, with no escapes or near-overflow numbers.

    Nearly all orders match and can skip the JSON parser, which more than halves the cost.
    """
    return text.rlike(_CANONICAL_ORDER_PATTERN)


def is_readable(text: Column) -> Column:
    """Check whether the text starts with a well-formed JSON object. Never returns null."""
    parsed = from_json(text, f"{_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS)
    is_well_formed = parsed.eqNullSafe(
        struct(lit(None).cast("string").alias(_CORRUPT_RECORD_COLUMN))
    )
    return text.isNotNull() & (is_plain_order(text) | is_well_formed)


def parse_json_fields(
    text: Column, schema: str, extract_fields: Callable[[Column], dict[str, Column]]
) -> Column:
    """Parse JSON with ``schema`` into a struct of ``readable`` and the extracted fields."""

    def build_struct(parsed: Column) -> Column:
        # The parser flags both type mismatches and syntax errors as corrupt, so only flagged
        # records need a second parse to distinguish the two.
        readable = parsed.isNotNull() & (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            | is_readable(parsed[_CORRUPT_RECORD_COLUMN])
        )
        field_cols = [
            when(readable, value).alias(name)
            for name, value in extract_fields(parsed).items()
        ]
        return struct(readable.alias("readable"), *field_cols)

    # Bind the parse result to a lambda argument so it is evaluated once for all fields.
    parsed = from_json(
        text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )
    return transform(array(parsed), build_struct)[0]


def order_fields(text: Column) -> Column:
    """Return a struct of ``readable``, ``productId``, ``quantity`` and ``timestamp`` (epoch seconds)."""

    def cast_if_integer(value: Column, sql_type: str) -> Column:
        return when(schema_of_variant(value) == "BIGINT", value.try_cast(sql_type))

    def extract_fields(order: Column) -> dict[str, Column]:
        values = {
            "productId": order["productId"],
            "quantity": cast_if_integer(order["quantity"], "int"),
            "timestamp": cast_if_integer(order["timestamp"], "bigint"),
        }
        # Fall back only for values a variant cannot hold, such as an object with duplicate keys.
        fallback = from_json(
            order[_CORRUPT_RECORD_COLUMN], ORDER_FIELDS, _STRICT_JSON_OPTIONS
        )
        return {
            name: when(order[_CORRUPT_RECORD_COLUMN].isNull(), value).otherwise(
                fallback[name]
            )
            for name, value in values.items()
        }

    parsed = parse_json_fields(text, _VARIANT_ORDER_FIELDS, extract_fields)
    return when(is_plain_order(text), _parse_canonical_order(text)).otherwise(parsed)


def _parse_canonical_order(text: Column) -> Column:
    substring_index = F.substring_index
    return struct(
        lit(True).alias("readable"),
        substring_index(substring_index(text, '"', 4), '"', -1).alias("productId"),
        substring_index(substring_index(text, ":", -2), ",", 1)
        .try_cast("int")
        .alias("quantity"),
        substring_index(substring_index(text, ":", -1), "}", 1)
        .try_cast("bigint")
        .alias("timestamp"),
    )


def extract_product_columns(product: Column, raw_price: Column) -> dict[str, Column]:
    """Extract typed columns from a struct parsed with ``PRODUCT_FIELDS``.

    The price is either a plain decimal string or a JSON number, whose exact text must be passed
    as ``raw_price``. It is rounded to cents.
    """
    decimal_text = regexp_substr(
        product["price"].cast("string"), lit(r"\A-?\d+(?:\.\d+)?\z")
    )
    price = coalesce(regexp_substr(raw_price, lit(r"\A-?\d.*")), decimal_text)
    return {
        "product_id": product["id"],
        "name": product["name"],
        "category": product["category"],
        "price": price.try_cast("decimal(10,2)"),
        "description": product["description"],
    }


def product_fields(text: Column) -> Column:
    """Return a struct of ``readable`` and the columns from ``extract_product_columns``."""

    def extract_fields(product: Column) -> dict[str, Column]:
        values = extract_product_columns(product, to_json(product["price"]))
        # A price that a variant cannot hold, such as an object with duplicate keys, fails the
        # parse, so fall back to the all-string schema.
        reparsed = from_json(
            product[_CORRUPT_RECORD_COLUMN], PRODUCT_FIELDS, _STRICT_JSON_OPTIONS
        )
        fallback = extract_product_columns(reparsed, lit(""))
        return {
            name: when(product[_CORRUPT_RECORD_COLUMN].isNull(), value).otherwise(
                fallback[name]
            )
            for name, value in values.items()
        }

    return parse_json_fields(text, _VARIANT_PRODUCT_FIELDS, extract_fields)


def stringify_json_numbers(text: Column) -> Column:
    """Rewrite JSON so that every string value is empty and every number is quoted.

    Parsed alongside the original, this identifies each value's type and keeps full numeric precision.
    """
    string_body = r'(?:[^"\\]++|\\.)*+'
    blanked_json = regexp_replace(
        text, rf'("{string_body}"\s*:)|("){string_body}(")', "$1$2$3"
    )
    return regexp_replace(
        blanked_json, rf'\G((?:"{string_body}"|[^"\d-]++)*+)([\d.eE+-]++)', '$1"$2"'
    )


def request_fields(text: Column) -> Column:
    """Parse a recommendation event into a struct of ``readable``, ``login`` and ``action``."""
    return parse_json_fields(
        text,
        REQUEST_FIELDS,
        lambda event: {"login": event["user"], "action": event["action"]},
    )


def json_string(text: Column) -> Column:
    """Encode text as a quoted and escaped JSON string, treating null as empty."""
    return regexp_replace(to_json(array(coalesce(text, lit("")))), r"\A\[|\]\z", "")


def build_order_json(product_id: Column, quantity: Column, placed_at: Column) -> Column:
    """Build an order payload. The quantity is inserted as is, so a non-number makes it unreadable."""
    return concat(
        lit('{"productId":'),
        json_string(product_id),
        lit(',"quantity":'),
        coalesce(quantity, lit("")),
        lit(',"timestamp":'),
        unix_seconds(placed_at).cast("string"),
        lit("}"),
    )


def build_request_json(user: Column) -> Column:
    """Build a recommendation request payload for a user."""
    user = coalesce(user, lit("")).alias("user")
    return to_json(struct(user, lit(RECOMMENDATION_ACTION).alias("action")))
