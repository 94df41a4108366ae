"""Rerank search hits by predicted conversion probability."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    avg,
    col,
    count_if,
    desc,
    exp,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    size,
    when,
)

from tillstream.functions.text import tokens
from tillstream.functions.times import start_of_day
from tillstream.operators.joins import LookupTable
from tillstream.operators.timeline import Timeline
from tillstream.shoppers.calls import CALL_ORDER
from tillstream.sources.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


def rerank(
    impressions: DataFrame, purchases: DataFrame, training_end: date
) -> DataFrame:
    """Assign a ``new_position`` by ``probability`` to hits shown on or after ``training_end``.

    A logistic regression is trained on earlier hits to predict conversion. To correct for position
    bias, position is a training feature, and every hit is then scored as if it were ranked first.
    Unlabeled hits are excluded from training but are still reranked. The mean reciprocal rank of
    converted hits is logged before and after reranking.
    """
    is_training = col("called_at") < start_of_day(training_end)
    hits, counts = materialize_with_metrics(
        _with_features(materialize(impressions, "outcomes"), purchases),
        "hits",
        ordered=count_if(is_training & col("converted")),
        ignored=count_if(is_training & ~col("converted")),
    )
    examples = hits.filter(is_training).dropna(subset="converted")
    log_odds = _fit(examples) if counts["ordered"] and counts["ignored"] else lit(0.0)
    rank_window = Window.partitionBy("call_id").orderBy(desc("probability"), "position")
    reranked = (
        hits.filter(~is_training)
        .withColumn("probability", 1 / (1 + exp(-log_odds)))
        .withColumn("new_position", row_number().over(rank_window))
        .select(
            "call_id",
            "position",
            "new_position",
            "product_id",
            "probability",
            "converted",
        )
    )
    mrr_aggs = {
        name: avg(when(col("converted"), 1 / col(name)))
        for name in ("position", "new_position")
    }
    reranked, metrics = materialize_with_metrics(reranked, "reranked", **mrr_aggs)
    log.info(
        "mean reciprocal rank: %(position)s as shown, %(new_position)s reordered",
        metrics,
    )
    return reranked


def _with_features(impressions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build point-in-time features, using only data available when each hit was shown."""
    sales = purchases.select("product_id", *CALL_ORDER, lit(1).alias("sale"))
    with_sales = Timeline.by_time(["product_id"], [*CALL_ORDER, "sale"]).running_sum(
        impressions.unionByName(sales, allowMissingColumns=True), sales=col("sale")
    )
    join_keys = ["login", "product_id"]
    first_purchases = purchases.groupBy(*join_keys).agg(
        F.min("called_at").alias("owned_at")
    )
    purchase_lookup = LookupTable.store(first_purchases, "first-purchases")
    hits = purchase_lookup.join_to(
        with_sales.filter(col("sale").isNull()), join_keys, "left"
    )

    def log_scale(col_name: str) -> Column:
        return log1p(least(greatest(col(col_name).cast("double"), lit(0.0)), lit(1e9)))

    query_tokens = array_distinct(tokens("arg1"))
    matched_tokens = array_intersect(query_tokens, tokens("name"))
    coverage = size(matched_tokens) / greatest(size(query_tokens), lit(1))
    bought_before = when(col("owned_at") < col("called_at"), 1.0).otherwise(0.0)
    features = array(
        log_scale("score"),
        log_scale("price"),
        log_scale("sales"),
        coverage,
        bought_before,
    )
    return hits.select(
        *CALL_ORDER, "position", "product_id", "converted", features.alias("signals")
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return a hit's log-odds at position 1 as an expression over ``signals``."""
    features = array_append("signals", F.log("position"))
    training = examples.select(
        array_to_vector(features).alias("features"),
        col("converted").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(training)
    weights = model.coefficients.toArray()[:-1]
    terms = (float(weight) * col("signals")[i] for i, weight in enumerate(weights))
    return sum(terms, lit(model.intercept))
