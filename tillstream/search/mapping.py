"""Infer field mappings for schemaless indexes."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillstream.functions.payloads import is_plain_order, is_readable
from tillstream.functions.text import as_text
from tillstream.operators.joins import estimate_row_bytes
from tillstream.operators.partitioning import deduplicate_by_key
from tillstream.sources.storage import materialize_with_metrics
from tillstream.sources.tables import LOG_ORDER

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Matches a key with its colon, a string value, or a sequence of digits. Substituting the capture
# groups preserves the keys and reduces each value to a placeholder of the same type.
_JSON_VALUE_PATTERN = rf'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}(")|(\d)\d*'
_ORDER_SHAPE = '{"productId":"","quantity":1,"timestamp":1}'


def infer_field_mapping(records: DataFrame) -> DataFrame:
    """Return the first-seen type, document count and conflict count per ``topic`` and field path.

    Documents are reduced to their JSON shape and counted first, so that only distinct shapes are
    traversed in Python. Replayed records are deduplicated, with the number of tasks based on the
    size of the reduced documents.
    """
    text = as_text("payload")
    without_values = regexp_replace(text, _JSON_VALUE_PATTERN, "$1$2$3$4")
    shape = (
        when(is_plain_order(text), _ORDER_SHAPE)
        .otherwise(without_values)
        .alias("shape")
    )
    index_name = col("topic").alias("index_name")
    reduced = records.filter(is_readable(text)).select(index_name, *LOG_ORDER, shape)
    reduced, metrics = materialize_with_metrics(
        reduced, "shapes", size=F.sum(estimate_row_bytes(reduced))
    )
    shapes = (
        deduplicate_by_key(reduced, reduced.columns, metrics["size"] or 0)
        .groupBy("index_name", "shape")
        .agg(count("*").alias("docs"), F.min(struct(*LOG_ORDER)).alias("first_seen"))
    )
    variants = (
        shapes.select("*", inline(_scalar_fields(col("shape"))))
        .groupBy("index_name", "field_path", "types")
        .agg(F.sum("docs").alias("docs"), F.min("first_seen").alias("first_seen"))
    )

    # The collected list is bounded: four types in order of appearance give at most 64 variants.
    sorted_variants = sort_array(collect_list(struct("first_seen", "types", "docs")))
    mapped_type = col("variants")[0]["types"][0]

    def count_conflicts(acc: Column, variant: Column) -> Column:
        return acc + when(
            variant["types"] != array(mapped_type), variant["docs"]
        ).otherwise(0)

    paths = variants.groupBy("index_name", "field_path").agg(
        sorted_variants.alias("variants"), F.sum("docs").alias("docs")
    )
    return paths.select(
        "index_name",
        "field_path",
        mapped_type.alias("mapped_type"),
        "docs",
        aggregate("variants", lit(0).cast("bigint"), count_conflicts).alias(
            "conflict_docs"
        ),
    )


def _scalar_fields(document: Column) -> Column:
    """Return each scalar field's path and its distinct types in order of appearance."""

    @arrow_udf("array<struct<field_path: string, types: array<string>>>")
    def extract_scalar_fields(documents: pa.Array) -> pa.Array:
        type_names = {str: "text", int: "long", float: "float", bool: "boolean"}
        decoder = json.JSONDecoder()

        def walk(text: str) -> list[tuple[str, list[str]]]:
            types_by_path: dict[str, dict[str, None]] = {}
            stack = [((), decoder.raw_decode(text.lstrip())[0])]
            while stack:
                path, value = stack.pop()
                if isinstance(value, dict):
                    stack += [
                        ((*path, key), child) for key, child in reversed(value.items())
                    ]
                elif isinstance(value, list):
                    stack += [(path, child) for child in reversed(value)]
                elif value is not None:
                    field_path = ".".join(path).encode(errors="replace").decode()
                    types_by_path.setdefault(field_path, {})[
                        type_names[type(value)]
                    ] = None
            return [
                (field_path, list(types)) for field_path, types in types_by_path.items()
            ]

        element_type = pa.struct(
            [("field_path", pa.string()), ("types", pa.list_(pa.string()))]
        )
        return pa.array(
            [walk(text) for text in documents.to_pylist()], pa.list_(element_type)
        )

    return extract_scalar_fields(document)
