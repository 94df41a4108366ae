"""Conversion of topic records into search documents and postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from tillstream.catalog.listings import parse_products
from tillstream.functions.text import tokens
from tillstream.operators.substrings import TermSet
from tillstream.screening.screen import filter_allowed
from tillstream.sources.storage import materialize
from tillstream.sources.tables import RECORD_ID
from tillstream.sources.topics import PRODUCTS

TEXT_FIELDS = ("name", "category", "description")


def doc_id(index_name: Column) -> Column:
    """Derive the document ID from the record ID, so that a replay overwrites the same document."""
    return concat_ws("+", index_name, *RECORD_ID).alias("doc_id")


def build_product_documents(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id`` and ``columns`` for each parseable product record, keeping all versions."""
    products = parse_products(records).filter("readable")
    return products.select(doc_id(lit(PRODUCTS)), *columns).distinct()


def index_products(records: DataFrame, terms: TermSet, *columns: str) -> DataFrame:
    """Screen raw product records and materialize allowed ones as documents for repeated searches."""
    return materialize(
        build_product_documents(filter_allowed(records, terms), *columns), "documents"
    )


def unpivot_text_fields(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot to one row per document and ``field``, with the value in ``text``."""
    return documents.unpivot("doc_id", list(fields), "field", "text")


def is_first_posting() -> Column:
    """Return a predicate that matches exactly one posting per text: that of its first token."""
    return col("positions")[0] == 0


def postings(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one posting per distinct ``token``, dropping the original column.

    Each posting has the token's zero-based ``positions``, its term ``frequency``, and the text's
    ``length`` in tokens. Identical tokens are grouped by sorting within the row, which avoids a
    shuffle and costs O(n log n) in the number of tokens.
    """
    other_cols = [name for name in df.columns if name != text_col]
    token_positions = transform(
        tokens(text_col),
        lambda token, pos: struct(token.alias("word"), pos.alias("at")),
    )
    sorted_tokens = col("words")
    run_starts = F.filter(
        transform(sorted_tokens, lambda _, i: i),
        lambda i: ~sorted_tokens[i].eqNullSafe(get(sorted_tokens, i - 1)),
    )

    def build_posting(start: Column, run_index: Column) -> Column:
        frequency = coalesce(get("starts", run_index + 1), size(sorted_tokens)) - start
        return struct(
            sorted_tokens[start].alias("token"),
            frequency.alias("frequency"),
            F.slice("places", start + 1, frequency).alias("positions"),
            size(sorted_tokens).alias("length"),
        )

    def unzip_entries(entries: Column) -> Column:
        return struct(entries["word"].alias("words"), entries["at"].alias("places"))

    return (
        df.select(
            *other_cols,
            inline(transform(array(sort_array(token_positions)), unzip_entries)),
        )
        .withColumn("starts", run_starts)
        .select(*other_cols, inline(transform("starts", build_posting)))
    )
