"""Deduplicate a batch of search queries into distinct token sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from tillstream.functions.text import fingerprint, token_set, tokens
from tillstream.sources.storage import materialize
from tillstream.sources.tables import create_single_row_df


def to_query_table(spark: SparkSession, queries: str | DataFrame) -> DataFrame:
    """Wrap a query string in a one-row ``query_text`` DataFrame; return a DataFrame unchanged."""
    if isinstance(queries, str):
        return create_single_row_df(spark, lit(queries).alias("query_text"))
    return queries


class QueryBatch:
    """A batch of queries keyed by token set.

    Queries that differ only in case, punctuation, word order or repeats share a ``query_key``.
    ``texts`` has one row per distinct ``query_text`` with its number of ``searches``; ``sets`` one
    per key with its ``tokens``; ``words`` one per key and ``token``; ``vocabulary`` one per token.
    """

    def __init__(self, queries: DataFrame):
        texts = queries.groupBy("query_text").agg(count("*").alias("searches"))
        texts = texts.withColumn("tokens", token_set(tokens("query_text")))
        self.texts = materialize(
            texts.withColumn("query_key", fingerprint("tokens")), "queries"
        )
        self.sets = self.texts.select("query_key", "tokens").distinct()
        self.words = self.sets.select("query_key", explode("tokens").alias("token"))
        self.vocabulary = self.texts.select(explode("tokens").alias("token")).distinct()

    def for_every_text(self, results: DataFrame) -> DataFrame:
        """Join results back to every ``query_text`` with their ``query_key``, and drop the key."""
        texts = self.texts.select("query_key", "query_text")
        return texts.join(results.hint("merge"), "query_key").drop("query_key")
