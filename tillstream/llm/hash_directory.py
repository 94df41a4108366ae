"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# The directory never has more than 2 ** MAX_DEPTH slots, which makes it safe to broadcast.
MAX_DEPTH = 22
ROOT_BUCKET = 1


def local_depth(bucket: int) -> int:
    """Return the number of leading bits shared by all hashes in a bucket."""
    return bucket.bit_length() - 1


class HashDirectory:
    """Maps the leading ``depth`` bits of a hash to its bucket.

    A bucket's id is its hash prefix with a 1 bit prepended: ``ROOT_BUCKET`` covers all hashes, and
    bucket b splits into 2b and 2b + 1. Each bucket therefore covers a contiguous hash range.
    """

    def __init__(self, buckets: Iterable[int] = (ROOT_BUCKET,)):
        buckets = list(buckets)
        self.depth = max(map(local_depth, buckets))
        self.slots = np.empty(1 << self.depth, np.int32)
        for bucket in buckets:
            self.slots[_get_bucket_slots(bucket, self.depth)] = bucket

    def buckets(self) -> list[int]:
        return np.unique(self.slots).tolist()

    def split(self, bucket: int) -> tuple[int, int]:
        """Split a bucket in two, doubling the directory if the bucket had only one slot."""
        if local_depth(bucket) == self.depth:
            self.slots = np.repeat(self.slots, 2)
            self.depth += 1
        children = (2 * bucket, 2 * bucket + 1)
        for child in children:
            self.slots[_get_bucket_slots(child, self.depth)] = child
        return children

    def split_overfull(self, slot_sizes: np.ndarray, capacity: int) -> None:
        """Split buckets until they fit ``capacity``, given the bytes per slot of a deeper directory.

        A bucket that covers only one of those slots is not split further. Its keys are very long or
        their hashes collide, so doubling the directory again would not separate them.
        """
        max_depth = local_depth(len(slot_sizes))
        pending = self.buckets()
        while pending:
            bucket = pending.pop()
            if (
                local_depth(bucket) < max_depth
                and slot_sizes[_get_bucket_slots(bucket, max_depth)].sum() > capacity
            ):
                pending.extend(self.split(bucket))


def _get_bucket_slots(bucket: int, depth: int) -> slice:
    num_slots = 1 << (depth - local_depth(bucket))
    start = bucket * num_slots - (1 << depth)
    return slice(start, start + num_slots)
