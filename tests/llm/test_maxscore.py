"""Test MaxScore search against brute-force pairwise scoring."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df
from tillstream.llm.maxscore import Shard, quantize_embeddings, top_matches

SCHEMA = "vec_id bigint, weights array<bigint>"


def best(
    query: list[int], vectors: dict[int, list[int]], k: int
) -> list[tuple[int, int]]:
    dot_products = {
        vec_id: sum(a * b for a, b in zip(query, vector))
        for vec_id, vector in vectors.items()
    }
    scores = {
        vec_id: min(dot_product, 2**63 - 1)
        for vec_id, dot_product in dot_products.items()
    }
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]


@pytest.mark.parametrize(
    "values",
    [range(-100, 100), [-1, 0, 1], [0] * 20 + [1, 7], range(-9, 0), [0, 1, 2**62]],
)
def test_shard_search_returns_top_k(values):
    rng = Random(1)
    vectors = [
        rng.choices(values, k=rng.choice([0, 1, 5, 70, 70, 70])) for _ in range(200)
    ]
    shard = Shard(pa.array(vectors, pa.list_(pa.int64())))
    for query in vectors[:40]:
        actual = shard.search(np.array(query, np.int64), 5)
        assert list(zip(*actual)) == best(query, dict(enumerate(vectors)), 5)


def test_skips_postings_of_non_essential_terms():
    shard = Shard(pa.array([[1_000 * (n % 10 == 0), *[1] * 9] for n in range(100)]))
    with patch.object(
        Shard, "_products", autospec=True, side_effect=Shard._products
    ) as products_spy:
        row_indices, _ = shard.search(np.ones(10, np.int64), 3)
    assert row_indices.tolist() == [0, 10, 20] and products_spy.call_count <= 5


def test_top_k_is_exact_across_shards_and_blocks(spark):
    rng = Random(2)
    vectors = {
        n: [3] * 8 if n % 3 else rng.choices(range(-5, 6), k=8) for n in range(-20, 130)
    }
    data = [*vectors.items(), (1, vectors[1]), (None, [9] * 8), (500, None)]
    vectors_df = with_conflicting_columns(create_df(spark, SCHEMA, data))
    actual_df = top_matches(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 4, shard_rows=20, block_rows=4
    )
    expected = [
        (query_id, rank, *match)
        for query_id in range(-20, 130, 10)
        for rank, match in enumerate(
            best(
                vectors[query_id],
                {n: v for n, v in vectors.items() if n != query_id},
                4,
            ),
            1,
        )
    ]
    assert_rows_equal(actual_df, expected)


def test_excludes_invalid_embeddings(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf")]]
    data = [*enumerate(invalid_embeddings), (10, [0.5, -0.001]), (11, [])]
    vectors_df = quantize_embeddings(
        create_df(spark, "vec_id bigint, embedding array<float>", data)
    )
    assert_rows_equal(vectors_df, [(10, [128, -1]), (11, [])])
    assert_rows_equal(
        top_matches(vectors_df, vectors_df), [(10, 1, 11, 0), (11, 1, 10, 0)]
    )
    assert top_matches(create_df(spark, SCHEMA, []), vectors_df).isEmpty()
