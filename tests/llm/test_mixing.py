"""Test source mixing against hand-computed targets."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, rows
from tillstream.llm.mixing import (
    allocate_mix,
    assign_cyclic_weights,
    build_mixed_documents,
    word_count,
)

SCHEMA = "doc_id bigint, source string, text string"
# The sources sort by code point as Z, a, b, é and null, so their weights are 1, 2, 3, 1 and 2.
DATA = [
    *((n, "Z", "w " * (1 + n % 9)) for n in range(900)),
    (1_000, "a", "x\u00a0x\ty\x0bz\r\n" * 10),
    (1_001, "b", "long " * 5_000),
    (1_002, "é", None),
    (1_003, "é", " "),
    (1_004, None, "n " * 700),
    (1_004, None, "n " * 700),
    (None, None, "n " * 70),
]
# Of 11,000 words, source a is capped at 90 and é at 0. The remaining 10,910 are split 1:3:2.
TARGETS = {"Z": 10_910 / 6, "a": 90, "b": 10_910 / 2, "é": 0, None: 10_910 / 3}


def run_allocation(spark, data, **options):
    docs = with_conflicting_columns(create_df(spark, SCHEMA, data))
    return allocate_mix(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), word_count(), **options
    )


@pytest.fixture(scope="module")
def allocation(spark):
    return run_allocation(spark, DATA)


def test_allocation_matches_each_source_budget(allocation):
    actual = allocation.collect()
    allocated_words = Counter()
    truncated_counts = Counter()
    assert len(actual) == len(DATA)
    for row in actual:
        source, epochs = row.document.source, row.target // (row.source_size or 1)
        assert row.target == pytest.approx(TARGETS[source])
        assert epochs * row.size <= row.taken <= min(3, epochs + 1) * row.size
        allocated_words[source] += row.taken
        truncated_counts[source] += row.taken % (row.size or 1) > 0
    assert allocated_words == Counter(
        {source: round(target) for source, target in TARGETS.items()}
    )
    assert max(truncated_counts.values()) == 1


def test_mixed_documents_match_allocated_word_counts(allocation):
    mixed_df = build_mixed_documents(allocation)
    word_counts = Counter()
    assert mixed_df.columns == allocation.select("document.*").columns
    for row in mixed_df.collect():
        word_counts[row.source] += len(row.text.encode().split())
    assert word_counts == Counter(
        {source: round(target) for source, target in TARGETS.items()}
    )


def test_allocation_is_independent_of_row_order_and_range_size(spark, allocation):
    assert rows(run_allocation(spark, DATA[::-1], range_rows=1)) == rows(allocation)


@pytest.mark.parametrize("data", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, data):
    allocation = run_allocation(spark, data)
    assert (
        allocation.count() == len(data) and build_mixed_documents(allocation).isEmpty()
    )
