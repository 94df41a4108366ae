"""Risk scoring that ranks new listings for review by their similarity to blocked products."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    format_string,
    length,
    lit,
    log,
    lower,
    regexp_replace,
    size,
    sqrt,
    transform,
    when,
)

from tillstream.catalog.categories import extract_text_features
from tillstream.functions.text import escape_regex
from tillstream.functions.times import start_of_day
from tillstream.operators.joins import LookupTable
from tillstream.operators.substrings import TermSet
from tillstream.sources.storage import materialize_with_metrics

# Pseudo-count used to smooth each feature's block rate toward the base rate.
_PRIOR_PRODUCTS = 10


def mask_terms(text: Column, terms: Column) -> Column:
    """Replace each character of every term match with a space, including overlapping matches."""

    def build_lookbehind(term: Column) -> Column:
        return format_string("(?<=(?=%s).{1,%d})", escape_regex(term), length(term))

    pattern = format_string(
        "(?s).(?:%s)", array_join(transform(terms, build_lookbehind), "|")
    )
    return when(size(terms) > 0, regexp_replace(text, pattern, lit(" "))).otherwise(
        text
    )


def predict_review_risks(
    catalog: DataFrame, terms: TermSet, training_end: date
) -> DataFrame:
    """Predict a ``risk`` from 0 to 1 for each screened listing logged on or after ``training_end``.

    Banned terms are masked to prevent label leakage, so the model learns from co-occurring words
    and prices. Each feature's weight is its shift in the log-odds of being blocked in the training
    set. Weights are summed and divided by the square root of the feature count to damp long texts.
    """
    name = lower("name")
    description = lower("description")
    catalog_with_hits = terms.with_hits(
        catalog, concat_ws("\n", name, description), "found"
    )
    features = extract_text_features(
        mask_terms(name, col("found")),
        mask_terms(description, col("found")),
        col("price"),
    )
    is_training = col("logged_at") < start_of_day(training_end)
    products, metrics = materialize_with_metrics(
        catalog_with_hits.select(
            "product_id", "blocked", "logged_at", features.alias("features")
        ),
        "features",
        examples=count_if(is_training),
        blocked=count_if(is_training & col("blocked")),
    )
    base_rate = (metrics["blocked"] + 1) / (metrics["examples"] + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    occurrences = products.withColumn("feature", explode("features"))
    smoothed_rate = (count_if("blocked") + _PRIOR_PRODUCTS * base_rate) / (
        count("*") + _PRIOR_PRODUCTS
    )
    feature_weights = (
        occurrences.filter(is_training)
        .groupBy("feature")
        .agg((log(smoothed_rate / (1 - smoothed_rate)) - base_log_odds).alias("shift"))
    )
    log_odds = base_log_odds + coalesce(F.sum("shift"), lit(0.0)) / sqrt(count("*"))
    return (
        LookupTable.store(feature_weights, "feature-shifts")
        .join_to(occurrences.filter(~is_training), ["feature"], "left")
        .groupBy("product_id", "blocked")
        .agg((1 / (1 + exp(-log_odds))).alias("risk"))
    )
