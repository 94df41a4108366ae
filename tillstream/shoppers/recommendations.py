"""Co-purchase recommendations and their response messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)

from tillstream.functions.text import as_text
from tillstream.operators.itemsets import Baskets
from tillstream.operators.joins import LookupTable
from tillstream.operators.ranking import explode_rank_range, global_rank, top_k
from tillstream.shoppers.baskets import MIN_SHARED_BASKETS, PARTNERS_PER_PRODUCT
from tillstream.sources.storage import materialize
from tillstream.sources.topics import build_message_columns

_RESPONSE_SCHEMA = (
    "user string, products array<struct<rank int, productId string, score bigint>>"
)


def get_top_unpurchased_products(
    users: DataFrame, history: DataFrame, product_ranks: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` highest-ranked products that are not in each login's purchase history.

    ``product_ranks`` holds the rank in ``place``. A login that bought n of the products only needs
    the top n + k ranks, so the cost is linear in history size instead of users times products.
    """
    purchased = history.join(product_ranks, "product_id").select("login", "place")
    increments = users.select("login", lit(k).alias("depth")).union(
        purchased.select("login", lit(1))
    )
    depths = increments.groupBy("login").agg(F.sum("depth").alias("depth"))
    candidates = explode_rank_range(depths, lit(1), col("depth"), "place").drop("depth")
    unpurchased = candidates.join(purchased, ["login", "place"], "left_anti")
    return (
        top_k(unpurchased, ["login"], ["place"], k)
        .drop("rank")
        .join(product_ranks, "place")
    )


def recommend(
    users: DataFrame,
    purchases: DataFrame,
    baskets: Baskets,
    available_products: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Recommend the top ``k`` available products that each login has not purchased yet.

    A candidate's score is the sum of its shared basket counts with the login's products that have
    it among their top co-purchases. Bestsellers break ties and fill any remaining slots.
    """
    product_counts = baskets.item_counts.table.withColumnRenamed("item", "product_id")
    product_counts = product_counts.join(available_products, "product_id", "left_semi")
    product_ranks = global_rank(
        product_counts, [desc("baskets"), "product_id"], "place"
    )
    user_lookup = LookupTable.store(users, "users")
    history = user_lookup.join_to(
        purchases.select("login", "product_id"), ["login"], "left_semi"
    )
    history = materialize(history.distinct(), "histories")

    pairs = baskets.partners(MIN_SHARED_BASKETS, PARTNERS_PER_PRODUCT)
    pairs = pairs.withColumnRenamed("partner", "product_id").join(
        product_ranks, "product_id"
    )
    candidates = LookupTable.store(pairs, "partners").join_to(
        history.toDF("login", "item"), ["item"]
    )
    candidates = candidates.join(history, ["login", "product_id"], "left_anti")
    fallbacks = get_top_unpurchased_products(
        user_lookup.table, history, product_ranks, k
    ).withColumn("together", lit(0))

    group_cols = ["login", "product_id", "place"]
    scored = (
        candidates.select(*group_cols, "together")
        .unionByName(fallbacks.select(*group_cols, "together"))
        .groupBy(*group_cols)
        .agg(F.sum("together").alias("score"))
    )
    recommendations = top_k(scored, ["login"], [desc("score"), "place"], k)
    return recommendations.select("login", "rank", "product_id", "score")


def build_response_messages(recommendations: DataFrame) -> DataFrame:
    """Build one message per user, keyed by login, listing recommended products in rank order."""
    entry = struct("rank", col("product_id").alias("productId"), "score")
    responses = recommendations.groupBy(col("login").alias("user")).agg(
        sort_array(collect_list(entry)).alias("products")
    )
    return responses.select(
        build_message_columns(to_json(struct("user", "products")), key=col("user"))
    )


def parse_response_messages(records: DataFrame) -> DataFrame:
    """Parse messages into recommendation rows; the inverse of ``build_response_messages``."""
    response = from_json(as_text("payload"), _RESPONSE_SCHEMA).alias("response")
    exploded = records.select(response).select(
        "response.user", inline("response.products")
    )
    return exploded.toDF("login", "rank", "product_id", "score")
