"""Test that processing long texts in chunks preserves n-gram counts and bounds memory usage."""

from __future__ import annotations

import tracemalloc
from random import Random

import numpy as np
import pytest

from tests.llm.support import generate_text
from tillstream.llm import characters
from tillstream.llm.arrays import count_values
from tillstream.llm.language import trigram_tally
from tillstream.llm.toxicity import NgramFeatures, hash_ngrams


@pytest.mark.parametrize("stretch_chars", [1, 2, 3, 7, 20])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, stretch_chars):
    def count_ngrams(text: str) -> list[list[int]]:
        return [
            column.tolist()
            for column in (*trigram_tally(text), *count_values(hash_ngrams(text)))
        ]

    rng = Random(1)
    texts = ["".join(rng.choices("abΣİ1  .😀", k=length)) for length in range(60)]
    expected = list(map(count_ngrams, texts))
    monkeypatch.setattr(characters, "STRETCH_CHARS", stretch_chars)
    assert list(map(count_ngrams, texts)) == expected


def test_long_text_is_fully_processed_in_bounded_memory():
    last_word_hashes, _ = count_values(hash_ngrams("xyz"))
    features = NgramFeatures(last_word_hashes, np.ones(len(last_word_hashes)))
    text = f"{generate_text(Random(2), 2_000)} " * 800 + "xyz"
    trigram_tally("builds the table of letters")

    tracemalloc.start()
    try:
        (matched_features, _), (_, counts) = features.of(text), trigram_tally(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(matched_features) == len(last_word_hashes) and counts.sum() == len(text)
    assert peak_bytes < 32 << 20
