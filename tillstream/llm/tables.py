"""Table schemas and common column expressions for a training corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table. ``SCHEMAS`` lists the expected columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_column(name: str = "doc_id") -> Column:
    """Cast an id column of any integer type to bigint."""
    return col(name).cast("bigint").alias(name)


def text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def utf8_column(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary").alias(name)
