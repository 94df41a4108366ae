"""A toxicity classifier over character n-grams with naive Bayes features (Wang and Manning, 2012).

Spark counts the n-grams of all labelled texts by class. N-grams that are significantly more
frequent in toxic text are selected as features and scaled by their log-count ratios. Logistic
regression then learns a weight for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    log1p,
    xxhash64,
)

from tillstream.llm.arrays import find_run_starts, mix_uint64, count_values
from tillstream.llm.characters import iter_word_characters
from tillstream.llm.optimize import minimize
from tillstream.llm.tables import id_column, text_column
from tillstream.llm.tasks import (
    Columns,
    map_batches,
    map_column,
    numbers,
    rows_to_columns,
    working_space,
)
from tillstream.sources.storage import materialize_with_metrics

NGRAM_SIZES = range(4, 7)
THRESHOLD = 0.3

_HASH_BITS = 30
_FILTER_BITS = 18
# Cap each n-gram's count per document so that a spammed word cannot dominate its ratio.
_MAX_VOTES = 16
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_EVIDENCE = 10.83
_MIN_LOG_RATIO = 1.0
# Normalize features by the fourth root of text length, as long texts have more spurious matches.
_TYPICAL_NGRAMS, _PRIOR_NGRAMS = 4_500, 600
# Use a large constant feature so that regularization barely affects the bias.
_BIAS_FEATURE = 10.0


@dataclass(frozen=True)
class NgramFeatures:
    """Sorted hashes of the selected n-grams and their naive Bayes log-count ratios."""

    hashes: np.ndarray
    log_ratios: np.ndarray

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's sparse feature vector as (indices, values)."""
        counts = np.zeros(len(self.hashes), np.int64)
        num_ngrams = 0
        for hashes in hash_ngrams(text):
            candidates = hashes[self._filter[hashes >> (_HASH_BITS - _FILTER_BITS)]]
            positions = self.hashes[:-1].searchsorted(candidates)
            np.add.at(counts, positions[self.hashes[positions] == candidates], 1)
            num_ngrams += len(hashes)
        indices = np.flatnonzero(counts)
        length_norm = (_TYPICAL_NGRAMS / (num_ngrams + _PRIOR_NGRAMS)) ** 0.25
        return (
            indices,
            np.log2(1 + counts[indices]) * length_norm * self.log_ratios[indices],
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        """Lookup table of selected hash prefixes, used to skip most binary searches."""
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self.hashes >> (_HASH_BITS - _FILTER_BITS)] = True
        return table


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the predicted probability that each text is toxic."""
        dot_products = [
            self.weights[indices] @ values
            for indices, values in map(self.features.of, texts)
        ]
        return _sigmoid(np.array(dot_products) + self.bias)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_features: int = 2_048,
    max_examples: int = 20_000,
    l2_penalty: float = 2.0,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    N-gram counts use every labelled document. The regression is fitted on a hash-based stratified
    sample of up to ``max_examples``, half from each class, reweighted to the true class sizes.

    Null text is treated as empty, and null labels and ids are ignored. An id with conflicting
    labels is treated as toxic. If there are no toxic examples, the model always scores 0.
    """
    is_toxic = col("toxic") == 1
    doc_labels = labels.select(id_column(), col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select(id_column(), text_column())
    with working_space(documents.sparkSession):
        examples, class_sizes = materialize_with_metrics(
            texts.join(doc_labels.hint("shuffle_hash"), "doc_id"),
            "examples",
            clean=count_if(~is_toxic),
            toxic=count_if(is_toxic),
        )
        features = _select_ngram_features(examples, max_features)
        if not class_sizes["toxic"]:
            return ToxicityModel(features, np.zeros(0), -np.inf)
        sample = _sample_and_encode(examples, features, max_examples // 2)
    return _fit(
        sample,
        features,
        np.array([class_sizes["clean"], class_sizes["toxic"]]),
        l2_penalty,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the ``score`` of its full ``text``, and ``predicted`` (0 or 1).

    Scores at or above the threshold are flagged.
    Null or empty text scores the same as text with no matching features. Returns one row per input
    row, including null or duplicate ids, so empty input returns no rows. Other columns are ignored.
    """
    scored = documents.select(id_column(), _score(documents, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_out_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that ``score_toxicity`` would flag. Preserves all columns and does not shuffle."""
    return documents.filter(_score(documents, model) < threshold)


def hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes over a text's letters, digits and word breaks, one chunk at a time."""
    for chunk, overlap in iter_word_characters(
        text, "LMN", overlap=max(NGRAM_SIZES) - 1
    ):
        code_points = chunk + np.uint64(1)
        hashes = mix_uint64(code_points)
        hashes_by_size = []
        for size in range(2, NGRAM_SIZES.stop):
            hashes = mix_uint64(hashes[:-1] + code_points[size - 1 :])
            if size in NGRAM_SIZES:
                new_hashes = hashes[max(0, overlap - size + 1) :]
                hashes_by_size.append(new_hashes >> np.uint64(64 - _HASH_BITS))
        yield np.concatenate(hashes_by_size, dtype=np.int32, casting="unsafe")


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    return map_column(documents.sparkSession, text_column(), model.scores, "double")


def _select_ngram_features(examples: DataFrame, max_features: int) -> NgramFeatures:
    """Select the n-grams most significantly overrepresented in toxic texts, using a G-test."""
    batch_counts = map_batches(
        examples, _count_votes, "hash int, clean bigint, toxic bigint", 2 << 20
    )
    sums = {name: F.sum(name) for name in ("clean", "toxic")}
    counts = batch_counts.groupBy("hash").agg(
        *(total.alias(name) for name, total in sums.items())
    )
    counts, totals = materialize_with_metrics(counts, "ngrams", **sums)
    if not all(totals.values()):
        return NgramFeatures(np.zeros(0, np.int32), np.zeros(0))
    class_fractions = {
        name: total / sum(totals.values()) for name, total in totals.items()
    }

    def log_rate(name: str) -> Column:
        return log1p(col(name) / class_fractions[name])

    def g_test_term(name: str) -> Column:
        expected = (col("clean") + col("toxic")) * class_fractions[name]
        return coalesce(2 * col(name) * log(col(name) / expected), lit(0.0))

    log_ratio = (log_rate("toxic") - log_rate("clean")).alias("log_ratio")
    g_statistic = g_test_term("toxic") + g_test_term("clean")
    significant = counts.filter(
        (log_ratio > _MIN_LOG_RATIO) & (g_statistic >= _MIN_EVIDENCE)
    )
    selected = (
        significant.orderBy(g_statistic.desc(), "hash")
        .limit(max_features)
        .select("hash", log_ratio)
    )
    return NgramFeatures(
        *numbers(selected.toArrow().sort_by("hash"), "hash", "log_ratio")
    )


def _count_votes(batch: pa.RecordBatch) -> Columns:
    hashes, counts = zip(
        *(count_values(hash_ngrams(text)) for text in batch["text"].to_pylist())
    )
    is_toxic = (
        batch["toxic"].to_numpy().repeat([len(doc_hashes) for doc_hashes in hashes])
    )
    hashes, capped_counts = np.concatenate(hashes), np.concatenate(counts).clip(
        max=_MAX_VOTES
    )
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    total, toxic = (
        np.add.reduceat(x[order], starts)
        for x in (capped_counts, capped_counts * is_toxic)
    )
    return hashes[order[starts]], total - toxic, toxic


def _sample_and_encode(
    examples: DataFrame, features: NgramFeatures, max_per_class: int
) -> pa.Table:
    """Featurize a stratified sample. Only its keys (up to ``2 * max_per_class``) are broadcast."""
    keyed = examples.withColumn("key", xxhash64("doc_id", "text"))
    clean_keys, toxic_keys = (
        keyed.filter(col("toxic") == label)
        .select("key")
        .orderBy("key")
        .limit(max_per_class)
        for label in (0, 1)
    )

    def encode(batch: pa.RecordBatch) -> Columns:
        indices, values = rows_to_columns(map(features.of, batch["text"].to_pylist()))
        downcast = [x.astype(np.int32) for x in indices], [
            x.astype(np.float32) for x in values
        ]
        return batch["key"], batch["toxic"], *downcast

    sample = keyed.join(broadcast(clean_keys.union(toxic_keys)), "key", "left_semi")
    schema = "key bigint, toxic int, found array<int>, values array<float>"
    return (
        map_batches(sample, encode, schema)
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )


def _fit(
    sample: pa.Table,
    features: NgramFeatures,
    class_sizes: np.ndarray,
    l2_penalty: float,
) -> ToxicityModel:
    """Fit an L2-regularized logistic regression. The last weight is the bias term."""
    labels = sample["toxic"].to_numpy()
    indices = sample["found"].combine_chunks()
    rows = indices.value_parent_indices().to_numpy()
    columns = indices.flatten().to_numpy()
    values = sample["values"].combine_chunks().flatten().to_numpy()
    sample_weights = class_sizes[labels] / np.bincount(labels)[labels]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[columns] * values, len(labels))
        logits = logits + weights[-1] * _BIAS_FEATURE
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        errors = sample_weights * (_sigmoid(logits) - labels)
        feature_gradient = np.bincount(
            columns, errors[rows] * values, len(features.hashes)
        )
        gradient = np.append(feature_gradient, errors.sum() * _BIAS_FEATURE)
        return (
            loss + l2_penalty * (weights @ weights) / 2,
            gradient + l2_penalty * weights,
        )

    weights = minimize(objective, len(features.hashes) + 1, max_steps=200)
    return ToxicityModel(features, weights[:-1], weights[-1] * _BIAS_FEATURE)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
