"""Test suffix array construction and substring deduplication against brute-force references."""

from __future__ import annotations

from itertools import groupby, product
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal
from tillstream.llm.substring_dedup import remove_duplicate_substrings
from tillstream.llm.suffix_array import build_suffix_array


def compute_expected_removals(data: list[tuple], min_bytes: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in data if doc_id is not None
    ]
    seen, results = set(), {}
    for doc_id, text in sorted(set(encoded_docs)):
        is_removed = [False] * len(text)
        for start in range(len(text) - min_bytes + 1):
            if text[start : start + min_bytes] in seen:
                is_removed[start : start + min_bytes] = [True] * min_bytes
            seen.add(text[start : start + min_bytes])
        runs = groupby(range(len(text)), is_removed.__getitem__)
        removed_runs = (list(run) for removed, run in runs if removed)
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        deduped_text = bytes(
            byte for byte, removed in zip(text, is_removed) if not removed
        )
        results[doc_id, text] = (doc_id, len(text), spans, deduped_text)
    return [results[row] for row in encoded_docs]


def test_suffixes_are_sorted():
    rng = Random(1)
    short_texts = (
        bytes(text) for size in range(8) for text in product(b"\0a\xff", repeat=size)
    )
    long_texts = [
        b"a" * 1_000,
        b"abc" * 333,
        rng.randbytes(500) * 3,
        generate_text(rng, 400).encode(),
    ]
    for text in [*short_texts, *long_texts]:
        assert build_suffix_array(text).tolist() == sorted(
            range(len(text)), key=lambda n: text[n:]
        )


def test_removes_duplicates_at_min_length_and_keeps_shorter_ones(spark):
    rng = Random(2)
    passage = generate_text(rng, 60, "abcéя中")
    long_text = generate_text(rng, 3_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(f"<{long_text[4_150 : 4_150 + size]}>" for size in (99, 100, 101)),
        *(long_text[9_000:9_060], long_text[9_060:9_120]),
        *(
            passage,
            f"{passage}|{passage}",
            "z" * 100,
            "y" * 101,
            long_text[::-1] + long_text,
        ),
    ]
    data = [*enumerate(texts, -3), (4, long_text), (None, passage)]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, data)),
        compute_expected_removals(data, 100),
    )


@pytest.mark.parametrize("size", [5, 50])
def test_deduplicates_common_passage_across_split_shards(spark, size):
    rng = Random(3)
    passage = generate_text(rng, 30)
    texts = [
        f"{generate_text(rng, n % 9)} {passage[n % 7 :]} {generate_text(rng, 6)}"
        for n in range(300)
    ]
    data = list(zip(rng.sample(range(1_000), 300), texts))
    data += [(1_000, generate_text(rng, 50))] * 100
    actual_df = remove_duplicate_substrings(
        documents(spark, data), min_bytes=size, shard_bytes=8_000
    )
    assert_rows_equal(actual_df, compute_expected_removals(data, size))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
