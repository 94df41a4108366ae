"""Item-based collaborative filtering over full purchase histories."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from tillstream.functions.times import start_of_day
from tillstream.operators.joins import LookupTable
from tillstream.operators.ranking import global_rank, top_k
from tillstream.shoppers.recommendations import get_top_unpurchased_products
from tillstream.sources.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_MAX_NEIGHBOURS = 20
# Each purchase is paired with this many of the buyer's subsequent first-time purchases.
_CONTEXT_WINDOW_SIZE = 16
# Pseudocount added to buyer counts to shrink the noisy affinities of products with few buyers.
_PRIOR_BUYERS = 10
_POPULARITY_WEIGHT = 0.3


def recommend_by_item_similarity(
    purchases: DataFrame, training_end: date, k: int = 10
) -> DataFrame:
    """Recommend ``k`` new products per login, trained on purchases before ``training_end``.

    Uses item-based collaborative filtering (Deshpande and Karypis, 2004) with a sliding context
    window, as in word embeddings. Each product in a login's history scores its nearest neighbours
    by the fraction of its buyers who bought them shortly before or after. Every purchase is used,
    at a constant cost regardless of history length. A small popularity term breaks ties and covers
    cold-start logins. The number of hits on held-out purchases is logged for both the model and a
    bestseller baseline.
    """
    is_training = col("called_at") < start_of_day(training_end)
    holdout = purchases.filter(~is_training).select("login", "product_id")
    first_purchases = (
        purchases.filter(is_training)
        .groupBy("login", "product_id")
        .agg(F.min("called_at").alias("at"))
    )
    sequences = global_rank(first_purchases, ["login", "at", "product_id"], "turn")
    history = sequences.select("login", "product_id")
    buyer_counts = history.groupBy("product_id").agg(count("*").alias("buyers"))
    product_ranks = global_rank(buyer_counts, [desc("buyers"), "product_id"], "place")
    logins, metrics = materialize_with_metrics(
        history.select("login").distinct(), "logins", logins=count("*")
    )
    bestsellers = get_top_unpurchased_products(logins, history, product_ranks, k)
    bestsellers = materialize(bestsellers.select("login", "product_id"), "bestsellers")

    affinity = col("together") / (col("buyers") + _PRIOR_BUYERS)
    neighbours = _find_item_neighbours(sequences)
    affinities = neighbours.join(product_ranks, "product_id").select(
        col("product_id").alias("item"),
        col("partner").alias("product_id"),
        affinity.alias("affinity"),
    )
    user_items = history.toDF("login", "item")
    candidates = (
        LookupTable.store(affinities, "affinities")
        .join_to(user_items, ["item"])
        .drop("item")
    )
    popularity = _POPULARITY_WEIGHT * col("buyers") / max(metrics["logins"], 1)
    scored = (
        candidates.unionByName(bestsellers.withColumn("affinity", lit(0.0)))
        .groupBy("login", "product_id")
        .agg(F.sum("affinity").alias("affinity"))
        .join(history, ["login", "product_id"], "left_anti")
        .join(product_ranks, "product_id")
        .withColumn("score", F.round(col("affinity") + popularity, 9))
    )
    recommendations = top_k(scored, ["login"], [desc("score"), "place"], k)
    recommendations = materialize(
        recommendations.select("login", "rank", "product_id", "score"),
        "recommendations",
    )
    log.info(
        "recommender: %s hits, bestseller baseline: %s",
        *_count_hits(holdout, recommendations, bestsellers),
    )
    return recommendations


def _find_item_neighbours(sequences: DataFrame) -> DataFrame:
    """Return each product's top neighbours (``partner``) by co-occurrence count (``together``)."""
    next_positions = explode(
        sequence(col("turn") + 1, col("turn") + _CONTEXT_WINDOW_SIZE)
    ).alias("turn")
    context_items = sequences.select(
        "login", "turn", col("product_id").alias("partner")
    )
    pairs = sequences.select("login", "product_id", next_positions).join(
        context_items, ["login", "turn"]
    )
    swapped = struct(
        col("partner").alias("product_id"), col("product_id").alias("partner")
    )
    symmetric_pairs = pairs.select(
        inline(array(struct("product_id", "partner"), swapped))
    )
    pair_counts = symmetric_pairs.groupBy("product_id", "partner").agg(
        count("*").alias("together")
    )
    return top_k(
        pair_counts, ["product_id"], [desc("together"), "partner"], _MAX_NEIGHBOURS
    )


def _count_hits(
    holdout: DataFrame, model_recs: DataFrame, baseline_recs: DataFrame
) -> tuple[int, int]:
    join_keys = ["login", "product_id"]
    all_recs = model_recs.select(*join_keys, lit(True).alias("by_model")).union(
        baseline_recs.select(*join_keys, lit(False))
    )
    hits = all_recs.join(holdout, join_keys, "left_semi")
    return tuple(hits.agg(count_if("by_model"), count_if(~col("by_model"))).first())
