"""Test the extendible hash index against a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal
from tillstream.llm.exact_dedup import HashIndex, exact_duplicates
from tillstream.llm.hash_directory import HashDirectory


def compute_expected_groups(data: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in data:
        if doc_id is not None:
            groups[re.sub("[ \t-\r]", "", text or "")].append(
                (-len(text or ""), doc_id)
            )
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for key, group in groups.items()
        for _, doc_id in group
    ]


def test_directory_doubles_and_splits_only_overfull_buckets():
    directory = HashDirectory()
    directory.split_overfull(np.array([9, 9, 1, 1, 2, 2, 2, 2]), capacity=8)
    assert directory.depth == 3
    assert directory.slots.tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a\x0b\x0cb",
        " ab ",
        "a\u00a0b",
        "Ab",
        "é ",
        " é",
    ]
    data = [*enumerate(texts), (3, "a"), (None, "a")]
    assert_rows_equal(
        exact_duplicates(documents(spark, data)), compute_expected_groups(data)
    )
    assert exact_duplicates(documents(spark, [])).isEmpty()


def test_hash_collisions_do_not_merge_distinct_texts(spark, folder):
    index = HashIndex(
        folder, bucket_bytes=2_000, hash_of=lambda key: len(key) % 2 << 62
    )
    data = [(n, f"text {(90 - n) % 40}") for n in range(90)]
    index.add(documents(spark, data[:30]))
    index.add(documents(spark, data[30:]))
    assert_rows_equal(index.groups(), compute_expected_groups(data))


def test_index_grows_and_small_incremental_load_rewrites_one_bucket(spark, folder):
    rng = Random(1)
    index = HashIndex(folder, bucket_bytes=20_000)
    data = [(n, "common" if n % 3 == 0 else generate_text(rng, 5)) for n in range(400)]
    index.add(documents(spark, data[:20]))
    assert index.directory().depth == 0
    index.add(documents(spark, data[20:]))
    assert index.directory().depth >= 3

    new_rows = [(1_000, " com mon ")]
    index.add(documents(spark, new_rows))
    assert len((folder / "load-00000002" / "buckets").names("bucket=*")) == 1
    assert_rows_equal(
        HashIndex(folder).groups(), compute_expected_groups(data + new_rows)
    )
