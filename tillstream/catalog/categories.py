"""Product category prediction from text features."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log2,
    transform,
)

from tillstream.functions.text import is_filled, tokens
from tillstream.functions.times import start_of_day
from tillstream.operators.joins import LookupTable
from tillstream.operators.ranking import top_k
from tillstream.sources.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Smoothing pseudo-count added to each feature's total to down-weight rare features.
_PRIOR_PRODUCTS = 2
_VOTES_PER_FEATURE = 3


def extract_text_features(name: Column, description: Column, price: Column) -> Column:
    """Return distinct name and description tokens, prefixed name tokens and a log2 price bucket."""
    name_features = transform(tokens(name), lambda token: concat(lit("name:"), token))
    price_bucket = concat_ws(":", lit("price"), floor(log2(price)), lit(""))
    features = concat(
        tokens(name), tokens(description), name_features, array(price_bucket)
    )
    return array_distinct(features)


def predict_categories(catalog: DataFrame, training_end: date) -> DataFrame:
    """Predict categories for listings that are unlabeled or logged on or after ``training_end``.

    Each feature votes for its most frequent training categories. Votes are weighted by the squared
    category share, so one discriminative token outweighs many common ones. Accuracy on the labeled
    holdout listings is logged.
    """
    features = extract_text_features(col("name"), col("description"), col("price"))
    is_training = is_filled("category") & (
        col("logged_at") < start_of_day(training_end)
    )
    products = catalog.select(
        "product_id",
        "category",
        features.alias("features"),
        is_training.alias("is_example"),
    )
    products = materialize(products, "features")
    train_df = products.filter("is_example")
    inference_df = products.filter("not is_example")

    inference_features = inference_df.select(
        "product_id", explode("features").alias("feature")
    )
    category_scores = (
        LookupTable.store(_compute_feature_votes(train_df), "votes")
        .join_to(inference_features, ["feature"])
        .groupBy("product_id", "voted")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
    )
    top_categories = top_k(
        category_scores, ["product_id"], [desc("weight"), "voted"], 1
    )
    majority_class = (
        train_df.groupBy("category").count().orderBy(desc("count"), "category").first()
    )
    fallback = lit(majority_class and majority_class.category).cast("string")
    predictions = inference_df.join(top_categories, "product_id", "left").select(
        "product_id",
        "category",
        coalesce("voted", fallback).alias("predicted_category"),
    )

    predictions, metrics = materialize_with_metrics(
        predictions,
        "categories",
        checked=count_if(is_filled("category")),
        right=count_if(col("category") == col("predicted_category")),
    )
    log.info(
        "category model: right on %(right)s of %(checked)s later listings", metrics
    )
    return predictions


def _compute_feature_votes(train_df: DataFrame) -> DataFrame:
    labeled_features = train_df.select(
        explode("features").alias("feature"), col("category").alias("voted")
    )
    counts = labeled_features.groupBy("feature", "voted").count()
    totals = counts.groupBy("feature").agg(F.sum("count").alias("total"))
    top_categories = top_k(
        counts, ["feature"], [desc("count"), "voted"], _VOTES_PER_FEATURE
    )
    share = col("count") / (col("total") + _PRIOR_PRODUCTS)
    return top_categories.join(totals, "feature").select(
        "feature", "voted", (share**2).alias("weight")
    )
