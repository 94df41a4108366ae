"""Count, facet and rank the products whose names match a query.

A frequent token appears in a fixed fraction of all names and queries, so joining queries to their
matches would scale quadratically. These jobs aggregate per token instead, and correct the result
using the much smaller set of names that share two or more tokens with a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, get, size, struct, when

from tillstream.functions.text import fingerprint, token_set, tokens
from tillstream.operators.overlap import overlaps
from tillstream.operators.ranking import top_k
from tillstream.search.queries import QueryBatch
from tillstream.sources.storage import materialize


def compute_facets(documents: DataFrame, queries: QueryBatch, facet: str) -> DataFrame:
    """Return the hit count and price range per ``query_key`` and ``facet`` value."""
    total_hits = F.sum("hits").alias("hits")
    price_aggs = [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]
    name_stats = documents.groupBy(
        token_set(tokens("name")).alias("tokens"), facet
    ).agg(
        count("*").alias("hits"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    name_stats = materialize(name_stats, "names")

    per_token = name_stats.withColumn("token", explode("tokens")).groupBy(
        "token", facet
    )
    token_counts = queries.words.join(
        per_token.agg(total_hits, *price_aggs), "token"
    ).drop("token")
    # Wrapping the facet in a struct makes the join null-safe.
    name = struct(fingerprint("tokens"), facet, "hits").alias("name")
    overcount_corrections = overlaps(
        queries.sets, name_stats.select(name, "tokens")
    ).select(
        "query_key",
        f"name.{facet}",
        ((1 - col("shared")) * col("name.hits")).alias("hits"),
    )
    combined = token_counts.unionByName(overcount_corrections, allowMissingColumns=True)
    return combined.groupBy("query_key", facet).agg(total_hits, *price_aggs)


def count_matches(documents: DataFrame, queries: QueryBatch) -> DataFrame:
    """Count the allowed and ``blocked`` documents that match each query."""
    blocked, hits = col("blocked"), col("hits")
    counts = (
        compute_facets(documents, queries, "blocked")
        .groupBy("query_key")
        .agg(
            F.sum(when(~blocked, hits)).alias("hits"),
            F.sum(when(blocked, hits)).alias("blocked_hits"),
        )
    )
    query_counts = queries.texts.join(counts, "query_key", "left").fillna(0)
    return query_counts.select("query_text", "searches", "hits", "blocked_hits")


def rank_matches_by_sales(
    products: DataFrame, units_sold: DataFrame, queries: QueryBatch, k: int = 10
) -> DataFrame:
    """Return each query's ``k`` best-selling products whose name contains all query tokens."""
    by_sales = [desc("units"), "product_id"]
    sales = products.join(units_sold, "product_id", "left").fillna(0, ["units"])
    output_cols = ["product_id", "name", "price", "units"]
    sales = sales.select(*output_cols, token_set(tokens("name")).alias("tokens"))
    sales = materialize(
        top_k(sales, ["tokens"], by_sales, k).drop("rank"), "bestsellers"
    )

    names = sales.select("product_id", "units", "tokens")
    top_per_token = top_k(
        names.withColumn("token", explode("tokens")), ["token"], by_sales, k
    )
    single_token = queries.sets.filter(size("tokens") == 1).withColumn(
        "token", get("tokens", 0)
    )
    multi_token = overlaps(queries.sets, names, whole=True)
    cols = ["query_key", "product_id", "units"]
    hits = (
        single_token.join(top_per_token, "token")
        .select(*cols)
        .union(multi_token.select(*cols))
    )
    ranked = queries.for_every_text(top_k(hits, ["query_key"], by_sales, k))
    return (
        ranked.drop("units")
        .join(sales, "product_id")
        .select("query_text", "rank", *output_cols)
    )
