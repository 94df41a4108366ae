"""Test tokenization against the tokenizers library, and packing for correctness and efficiency."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tillstream.llm.packing import (
    ID_TYPE,
    pack_pieces,
    pack_by_sum_of_squares,
    tokenize_and_split,
    build_training_sequences,
)
from tillstream.llm.tokens import encoder, read_vocabulary


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    vocabulary = read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/{name}")
    tokenizer = Tokenizer.from_str(vocabulary)
    encode = encoder(vocabulary)
    rng = Random(1)
    fragments = [
        *" \n\t\u00a0\u2003é中😀1٣.'",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    for text in [*texts, *filter(None, EDGE_CASE_TEXTS), " " * 1_100_000 + "x"]:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(loads: dict[int, int]) -> int:
        return sum(
            n * n
            for n in Counter(load for load in loads.values() if load < 20).values()
        )

    lengths = Random(2).choices(range(1, 21), k=400)
    loads = {}
    for length, (bin_id, offset) in zip(lengths, pack_by_sum_of_squares(lengths, 20)):
        candidates = [
            loads | {n: load + length}
            for n, load in loads.items()
            if load + length <= 20
        ]
        assert offset == loads.get(bin_id, 0) and (bin_id in loads) == bool(candidates)
        loads[bin_id] = offset + length
        assert sum_of_squares(loads) == min(map(sum_of_squares, candidates or [loads]))


def test_packing_preserves_all_tokens_with_low_padding(spark):
    rng = Random(3)
    tokenizer = Tokenizer.from_str(read_vocabulary())
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_text(rng, n % 40) for n in range(600)),
    ]
    data = [*enumerate(texts), (3, "a"), (None, "no id")]
    pieces_df = tokenize_and_split(documents(spark, data), capacity=64)
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=250)

    expected = Counter()
    for doc_id, text in data:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = sorted({0, *range(len(token_ids), 0, -64)})
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            piece = np.array(token_ids[start:end], ID_TYPE)
            expected[doc_id, piece_index, start, len(piece), piece.tobytes()] += 1
    packed_rows = packed_df.orderBy("offset").collect()
    assert Counter(tuple(row[:5]) for row in packed_rows) == expected

    sequences = defaultdict(bytes)
    for row in packed_rows:
        assert len(sequences[row.sequence_id]) == ID_TYPE.itemsize * row.offset
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == ID_TYPE.itemsize * 64
    assert len(sequences) <= 1.01 * sum(row.length for row in packed_rows) / 64
    assert {
        row.sequence_id: row.ids
        for row in build_training_sequences(packed_df).collect()
    } == sequences


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).isEmpty()
