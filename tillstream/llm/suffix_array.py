"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return suffix start offsets in lexicographic suffix order. The text must be under 2 GiB."""
    return _sort_suffixes(np.frombuffer(text, np.uint8).astype(np.int32) + 1)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must be positive as 0 is used for padding."""
    size = len(symbols)
    if size < 2:
        return np.arange(size, dtype=np.int32)
    padded = np.concatenate([symbols, np.zeros(3, np.int32)])
    return _merge_nonsample_suffixes(padded, _sort_sample_suffixes(padded, size), size)


def _sort_sample_suffixes(padded: np.ndarray, size: int) -> np.ndarray:
    """Sort suffixes at positions 1 and 2 mod 3 by leading triple, recursing on ranks for ties."""
    # Include the empty suffix when needed so that the first half ends with a padded triple.
    halves = (slice(1, size + 1, 3), slice(2, size, 3))
    sample = np.r_[halves].astype(np.int32)
    triples = [
        np.concatenate([padded[shift:][half] for half in halves]) for shift in range(3)
    ]
    order = _radix_argsort(triples)

    is_new_triple = np.zeros(len(order), bool)
    for column in triples:
        sorted_column = column[order]
        is_new_triple[1:] |= sorted_column[1:] != sorted_column[:-1]
    if not is_new_triple[1:].all():
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.cumsum(is_new_triple, dtype=np.int32) + 1
        del triples, order
        order = _sort_suffixes(ranks)
    sample = sample[order]
    return sample[sample < size]


def _merge_nonsample_suffixes(
    padded: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them into the sorted sample.

    Suffixes are compared by first symbol, then by the rank of the following suffix. The sample's
    ranks order residue class 0 against class 1, and the ranks from that merge order class 0
    against class 2.
    """
    ranks = np.zeros(size + 1, np.int32)

    def sort_keys(starts: np.ndarray) -> np.ndarray:
        return padded[starts].astype(np.int64) << 32 | ranks[1:][starts]

    ranks[sample] = np.arange(1, len(sample) + 1)
    mod0 = 3 * _radix_argsort([padded[:size:3], ranks[1::3]])
    is_mod1 = sample % 3 == 1
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]

    num_smaller_mod1 = sort_keys(mod1).searchsorted(sort_keys(mod0))
    merged = _insert_at_sorted_positions(mod1, num_smaller_mod1, mod0)
    ranks[merged] = np.arange(1, len(merged) + 1)
    num_smaller_mod2 = sort_keys(mod2).searchsorted(sort_keys(mod0))
    return _insert_at_sorted_positions(
        sample, num_smaller_mod1 + num_smaller_mod2, mod0
    )


def _insert_at_sorted_positions(
    array: np.ndarray, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Like ``np.insert``, but requires ``positions`` to be sorted."""
    merged = np.full(len(array) + len(values), -1, np.int32)
    merged[positions + np.arange(len(values))] = values
    merged[np.flatnonzero(merged < 0)] = array
    return merged


def _radix_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort rows by LSD radix sort. Each pass packs as many columns as fit with the row index."""
    indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    pending, order = list(columns), None
    while pending:
        digits = np.zeros(len(indices), np.int64)
        used_bits = index_bits
        while (
            pending and used_bits + (width := int(pending[-1].max()).bit_length()) < 64
        ):
            digits |= pending.pop().astype(np.int64) << used_bits
            used_bits += width
        digits = (digits if order is None else digits[order]) | indices
        digits.sort()
        digits &= (1 << index_bits) - 1
        order = digits if order is None else order[digits]
    return order
