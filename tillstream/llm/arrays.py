"""NumPy helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np

# Distinct values in ascending order, and their counts.
ValueCounts = tuple[np.ndarray, np.ndarray]

# 2**64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MULTIPLIER
    return mixed


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of True."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def count_values(chunks: Iterable[np.ndarray]) -> ValueCounts:
    """Count values across one or more arrays, holding only one array in memory at a time."""
    return reduce(
        merged_tally, (np.unique(chunk, return_counts=True) for chunk in chunks)
    )


def merged_tally(*tallies: ValueCounts) -> ValueCounts:
    """Merge one or more ``ValueCounts`` by summing the counts for each value."""
    values, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    return values[order[starts]], np.add.reduceat(counts[order], starts)
