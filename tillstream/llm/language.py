"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds its three letter
vectors by rotating each by its position and multiplying them. A text's profile bundles (sums) its
trigram vectors, and a language's prototype bundles the trigram vectors of its training texts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from tillstream.llm.arrays import ValueCounts, merged_tally, count_values
from tillstream.llm.characters import iter_word_characters
from tillstream.llm.tables import id_column, text_column
from tillstream.llm.tasks import Columns, map_batches, numbers

UNDETERMINED = "und"
MAX_LANGUAGES = 4_096

# Each trigram is encoded as three code points packed into one integer.
_CODE_POINT_BITS = 21
_TRIGRAMS_PER_MATMUL = 512
_TEXTS_PER_MATMUL = 96


@dataclass(frozen=True)
class LanguageModel:
    """One L2-normalized prototype vector per language, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the nearest language and its cosine similarity for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        profiles = compute_text_profiles(texts, self.prototypes.shape[1])
        similarities = _l2_normalize(profiles) @ self.prototypes.T
        return [
            (
                (self.languages[scores.argmax()], float(scores.max().clip(0, 1)))
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, scores in zip(texts, similarities)
        ]


def train_language_model(
    documents: DataFrame, dimensions: int = 2_048
) -> LanguageModel:
    """Train a prototype for each non-null ``lang`` from all of its ``text``.

    Bundling is linear, so Spark counts the trigrams first and each vector is built once. Trigrams
    are weighted by the square root of their count so that the most frequent ones do not dominate.
    Texts without letters are ignored. Raises ``ValueError`` above ``MAX_LANGUAGES`` languages.
    """
    labelled = documents.select(col("lang").cast("string"), text_column()).dropna()
    schema = "lang string, trigram bigint, n bigint"
    counts = map_batches(labelled, _count_trigrams, schema, batch_bytes=4 << 20)
    weight = F.round(sqrt(F.sum("n"))).alias("weight")

    def bundle_batch(batch: pa.RecordBatch) -> Columns:
        langs, trigrams, weights = numbers(batch, "lang", "trigram", "weight")
        unique_langs, lang_indices = np.unique(langs, return_inverse=True)
        return unique_langs, list(
            bundle(lang_indices, trigrams, weights, len(unique_langs), dimensions)
        )

    trigram_weights = counts.groupBy("lang", "trigram").agg(weight)
    bundles = (
        map_batches(trigram_weights, bundle_batch, "lang string, bundle array<double>")
        .select("lang", posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "bundle"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(bundles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = np.array([row.bundle for row in bundles]).reshape(-1, dimensions)
    return LanguageModel(tuple(row.lang for row in bundles), _l2_normalize(prototypes))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) per document.

    The full ``text`` is scored. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties go to the first language by name. There is one
    output row per input row, even with a null or duplicate id, so empty input returns no rows.
    Other columns are ignored.
    """

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        texts, predictions = batch["text"].to_pylist(), []
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            predictions += model.predict(texts[start : start + _TEXTS_PER_MATMUL])
        return batch["doc_id"], *zip(*predictions)

    texts = documents.select(id_column(), text_column())
    return map_batches(
        texts, predict_batch, "doc_id bigint, lang_pred string, score double"
    )


def trigram_tally(text: str) -> ValueCounts:
    """Count all trigrams of a text's letters, combining marks and word boundaries."""

    def iter_trigram_chunks() -> Iterator[np.ndarray]:
        for chunk, _ in iter_word_characters(text, "LM", overlap=2):
            code_points = chunk.view(np.int64)
            yield code_points[:-2] << 2 * _CODE_POINT_BITS | code_points[
                1:-1
            ] << _CODE_POINT_BITS | code_points[2:]

    return count_values(iter_trigram_chunks())


def compute_text_profiles(texts: Sequence[str], dimensions: int) -> np.ndarray:
    """Sum each text's trigram vectors, weighted by the square roots of their counts."""
    trigrams, counts = zip(*map(trigram_tally, texts))
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text_trigrams) for text_trigrams in trigrams]
    )
    # Multiples of 1/8 sum exactly in floating point, so a profile does not depend on its batch.
    weights = (np.rint(8 * np.sqrt(np.concatenate(counts))) / 8).astype(np.float32)
    return bundle(
        text_indices, np.concatenate(trigrams), weights, len(texts), dimensions
    )


def generate_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Derive a pseudorandom vector from each code point's hash, so no vectors need to be stored."""
    num_bytes = -(-dimensions // 8)
    digests = b"".join(
        hashlib.shake_128(b"%d" % code_point).digest(num_bytes)
        for code_point in code_points
    )
    bits = np.unpackbits(
        np.frombuffer(digests, np.uint8).reshape(-1, num_bytes), 1, dimensions
    )
    return 2 * bits.view(np.int8) - 1


def bundle(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    weights: np.ndarray,
    num_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of the vectors of each group's distinct trigrams."""
    order = np.argsort(trigrams)
    group_ids = group_ids[order]
    weights = weights[order]
    vocabulary, counts = np.unique(trigrams, return_counts=True)
    vocab_indices = np.repeat(np.arange(len(vocabulary)), counts)
    unpacked = [
        vocabulary >> shift * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        for shift in range(3)
    ]
    code_points, letter_indices = np.unique(unpacked, return_inverse=True)
    letter_vectors = generate_letter_vectors(code_points, dimensions)
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in range(3)]

    bundles = np.zeros((num_groups, dimensions))
    for start in range(0, len(vocabulary), _TRIGRAMS_PER_MATMUL):
        block = letter_indices[:, start : start + _TRIGRAMS_PER_MATMUL]
        vectors = rotated[0][block[0]] * rotated[1][block[1]] * rotated[2][block[2]]
        entries = slice(*np.searchsorted(vocab_indices, [start, start + len(vectors)]))
        weight_matrix = np.zeros((num_groups, len(vectors)), weights.dtype)
        weight_matrix[group_ids[entries], vocab_indices[entries] - start] = weights[
            entries
        ]
        bundles += weight_matrix @ vectors.astype(weights.dtype)
    return bundles


def _count_trigrams(batch: pa.RecordBatch) -> Columns:
    counts_by_lang = defaultdict(list)
    for lang, text in zip(*batch.to_pydict().values()):
        counts_by_lang[lang].append(trigram_tally(text))
    trigrams, counts = zip(
        *(merged_tally(*lang_counts) for lang_counts in counts_by_lang.values())
    )
    langs = np.repeat(
        np.array(list(counts_by_lang), object),
        [len(lang_trigrams) for lang_trigrams in trigrams],
    )
    return langs, np.concatenate(trigrams), np.concatenate(counts)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
