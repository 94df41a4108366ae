"""Test the Hamming join and near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql.functions import greatest, lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, create_df
from tillstream.llm.hamming import MultiIndex
from tillstream.llm.minhash import compute_parity_bitmap, hash_shingles, signature
from tillstream.llm.near_dedup import near_duplicates


def compute_expected_clusters(data: list[tuple], shingle_words: int) -> list[tuple]:
    def build_shingles(text: str) -> set[str]:
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
        return {" ".join(words[start : start + shingle_words]) for start in starts}

    shingles = {n: build_shingles(text or "") for n, text in data if n is not None}
    clusters = {n: {n} for n in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n]))
        for n, _ in data
        if n in shingles
    ]


def apply_random_edits(rng: Random, text: str, edit_count: int) -> str:
    words = text.split()
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def test_signature_distance_estimates_jaccard_distance():
    rng, distances = Random(1), []
    for _ in range(300):
        words = [b"%d" % rng.getrandbits(60) for _ in range(100)]
        left, right = (
            hash_shingles(b" ".join(subset), 1) for subset in (words[:90], words[10:])
        )
        distances.append((signature(left, 200) != signature(right, 200)).sum())
        assert (
            np.bitwise_count(
                compute_parity_bitmap(left) ^ compute_parity_bitmap(right)
            ).sum()
            <= 20
        )
    assert abs(np.mean(distances) - 40) < 1 and abs(np.var(distances) - 32) < 7


def test_hamming_join_finds_all_pairs_within_max_distance(spark):
    index = MultiIndex(chunks=2, chunk_symbols=5, chunk_errors=2)
    signatures = np.random.default_rng(2).integers(0, 4, (80, index.length), np.uint8)
    signatures_df = create_df(
        spark, "doc_id bigint, signature binary", enumerate(map(bytes, signatures))
    )
    members_df = index.neighbourhoods(signatures_df).join(signatures_df, "doc_id")
    # Half of the rows already share a connected component, so pairs among them can be skipped.
    members_df = members_df.withColumn("component", greatest("doc_id", lit(39))).cache()
    pairs = (
        index.close_members(members_df, tile_rows=8)
        .select("left_id", "right_id")
        .collect()
    )
    leader_pairs = members_df.select("leader", "doc_id").collect()

    expected_pairs = {
        (a, b)
        for a, b in combinations(range(80), 2)
        if b >= 40 and (signatures[a] != signatures[b]).sum() <= index.max_distance
    }
    assert len(expected_pairs) > 100 and set(pairs) <= expected_pairs <= {
        *pairs,
        *leader_pairs,
    }


def test_clusters_match_brute_force(spark):
    rng = Random(3)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(20):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    words = generate_text(rng, 13).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "A  b",
            "a B",
            "É",
            "é",
            "one two three",
            "one two three four",
            "a a a a a",
            "a a a a",
        ),
        *(" ".join(words[:count]) for count in (13, 11, 9)),
        *(apply_random_edits(rng, original, rng.randrange(7)) for _ in range(200)),
        *(f"{boilerplate} {generate_text(rng, n)}" for n in range(1, 60)),
        *edit_chain,
    ]
    rng.shuffle(texts)
    data = [*enumerate(texts, -5), (0, texts[5]), (None, original)]
    actual_df = near_duplicates(documents(spark, data), shingle_words=4, tile_rows=16)
    assert_rows_equal(actual_df, compute_expected_clusters(data, 4))


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
