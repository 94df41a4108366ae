"""Word shingling, plus MinHash signatures and parity bitmaps for comparing shingle sets."""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash

from tillstream.llm.arrays import find_run_starts, mix_uint64

PARITY_BITS = 1_024

_SHINGLE_BATCH_SIZE = 512


def extract_shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return distinct ASCII-lowercased word n-grams. Text shorter than n words is one shingle."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of the text's shingles (see ``extract_shingles``)."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = word_hashes
    for offset in range(1, min(shingle_words, len(words))):
        hashes = mix_uint64(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(mix_uint64(hashes))
    return hashes[find_run_starts(hashes)]


def signature(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a b-bit MinHash signature (Li and König, 2010) of ``length`` 8-bit symbols.

    For two sets with Jaccard similarity J, each symbol differs with probability
    (1 - J) * 255 / 256.
    """
    masks, multipliers = _generate_permutations(length)
    high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(length, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
        permuted = high_bits[start : start + _SHINGLE_BATCH_SIZE, None] ^ masks
        permuted *= multipliers
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (mix_uint64(min_hashes.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def compute_parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Return a bitmap marking which of the ``PARITY_BITS`` hash buckets have an odd count.

    Each differing bit between two bitmaps implies an element present in only one of the sets, so
    their Hamming distance is a guaranteed lower bound on the size of the symmetric difference
    (Sandes, Teodoro and Melo, 2020).
    """
    buckets = (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=PARITY_BITS) & 1)


@cache
def _generate_permutations(length: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % n) for n in range(length)], np.uint64
    )
    return (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(
        np.uint32
    ) | np.uint32(1)
