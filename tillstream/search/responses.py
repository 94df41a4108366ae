"""Stored search server responses and the conversion of their hits into purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    lit,
    posexplode,
    struct,
    when,
)

from tillstream.functions.payloads import (
    PRODUCT_FIELDS,
    parse_json_fields,
    stringify_json_numbers,
    extract_product_columns,
    with_fields,
)
from tillstream.functions.text import is_filled
from tillstream.functions.times import to_micros, micros_between
from tillstream.operators.timeline import Timeline
from tillstream.shoppers.calls import (
    CALL_ORDER,
    SEARCH_ATTRIBUTION_WINDOW,
    get_purchases,
)
from tillstream.sources.storage import materialize


def flatten_hits(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``hits.hits`` into one row per hit, with its position and product fields.

    Hits are extracted as strings and parsed individually, so a malformed hit does not affect the
    others. This loses JSON types and rounds long numbers, so types and exact values are recovered
    with ``stringify_json_numbers``.
    """

    def extract_hits(body: Column) -> Column:
        schema = "hits struct<hits: array<string>>"
        return parse_json_fields(
            body, schema, lambda root: {"hits": root["hits"]["hits"]}
        )["hits"]

    def parse_hit(element: Column) -> Column:
        schema = f"_id string, _score string, _source struct<{PRODUCT_FIELDS}>"
        is_object = col("element.numbers").startswith("{")
        return from_json(when(is_object, element), schema)

    base_cols = ["call_id", *passthrough_cols]
    variants = {"hit": col("body"), "numbers": stringify_json_numbers(col("body"))}
    zipped = arrays_zip(
        *(extract_hits(body).alias(name) for name, body in variants.items())
    )
    exploded = responses.select(
        *base_cols, posexplode(zipped).alias("index", "element")
    )
    parsed = struct(*(parse_hit(col("element")[name]).alias(name) for name in variants))
    product_cols = extract_product_columns(
        col("hit._source"), col("numbers._source.price")
    )
    return with_fields(exploded, parsed).select(
        *base_cols,
        (col("index") + 1).alias("position"),
        col("hit._id").alias("doc_id"),
        col("numbers._score").try_cast("double").alias("score"),
        *(value.alias(name) for name, value in product_cols.items()),
    )


def shown_hits(
    responses: DataFrame,
    calls: DataFrame,
    window: timedelta = SEARCH_ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Join each hit to its call and flag whether it ``converted`` into a purchase.

    The flag is null for hits without a product id or terminal, whose conversion is unknown. If a
    response has no matching call, ``called_at`` falls back to ``received_at``.
    """
    hits = flatten_hits(responses, "received_at").drop("description")
    joined = hits.join(
        calls.select(*CALL_ORDER, "terminal_id", "login", "arg1"), "call_id", "left"
    )
    timestamped = joined.withColumn("called_at", coalesce("called_at", "received_at"))
    impressions = materialize(timestamped.drop("received_at"), "shown-hits")

    has_join_keys = col("terminal_id").isNotNull() & is_filled("product_id")
    purchases = (
        get_purchases(calls)
        .filter(has_join_keys)
        .withColumn("bought_at", col("called_at"))
    )
    lookahead = Timeline.by_time(["terminal_id", "product_id"], CALL_ORDER).reversed()
    matched = lookahead.asof_join(
        impressions.filter(has_join_keys), purchases, ["bought_at"], strict=True
    )
    in_window = micros_between("called_at", "bought_at") <= to_micros(window)
    flagged = matched.withColumn("converted", coalesce(in_window, lit(False))).drop(
        "bought_at"
    )
    return flagged.unionByName(
        impressions.filter(~has_join_keys), allowMissingColumns=True
    )


def compute_conversion_by_position(impressions: DataFrame) -> DataFrame:
    """Compute the conversion rate per result position, excluding hits with unknown conversion."""
    return (
        impressions.dropna(subset="converted")
        .groupBy("position")
        .agg(
            count("*").alias("shown"),
            count_if("converted").alias("converted"),
            (count_if("converted") / count("*")).alias("rate"),
        )
    )
