"""A self-join of signatures by Hamming distance with multi-index hashing (Norouzi et al., 2012).

Signatures are byte strings, and their distance is the number of positions at which they differ.
When split into m chunks, two signatures that differ in fewer than m * (e + 1) positions must have
a chunk with at most e mismatches. Each chunk is indexed once for every combination of e masked
positions, so such a pair is guaranteed to share a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.llm.keys import find_duplicate_key_entries
from tillstream.llm.tasks import Columns, map_groups, compute_shard_id
from tillstream.operators.joins import SaltedDataFrame
from tillstream.sources.storage import materialize

MAX_CHUNK_SYMBOLS = 6

# Takes two tables whose rows are paired by position and selects the pairs to keep.
PairFilter = Callable[[pa.Table, pa.Table], np.ndarray]

_PAIR_BATCH_SIZE = 16_384


def to_byte_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length byte strings to a matrix with one row per string."""
    values = column.to_pylist()
    width = len(values[0]) if values else 0
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), width)


@dataclass(frozen=True)
class MultiIndex:
    """A multi-index hashing scheme: the chunk layout and the mismatches tolerated per chunk."""

    chunks: int
    chunk_symbols: int = MAX_CHUNK_SYMBOLS
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of keys per signature, each packing a hash table id and unmasked symbols."""
        chunks = signatures.reshape(len(signatures), self.chunks, self.chunk_symbols)
        key_positions = list(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        )
        keys = np.arange(self.chunks * len(key_positions)).reshape(
            self.chunks, len(key_positions)
        )
        for positions in zip(*key_positions):
            keys = keys << 8 | chunks[:, :, positions]
        return keys.reshape(len(signatures), -1)

    def is_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left != right).sum(axis=-1, dtype=np.uint16) <= self.max_distance

    def neighbourhoods(self, documents: DataFrame) -> DataFrame:
        """Pair each ``doc_id`` with the ``leader`` (smallest id) of each of its keys, except itself.

        Two close signatures are either a leader and its member, or members of the same leader.
        Similar signatures share dozens of keys but few leaders, which limits repeated comparisons.
        """

        def build_entries(batch: pa.RecordBatch) -> list[np.ndarray]:
            keys = self.keys(to_byte_matrix(batch["signature"]))
            return [keys.ravel(), batch["doc_id"].to_numpy().repeat(keys.shape[1])]

        num_entries = (
            documents.count() * self.keys(np.zeros((1, self.length), np.uint8)).size
        )
        signatures = documents.select("doc_id", "signature")
        schema = "key bigint, doc_id bigint"
        collisions = find_duplicate_key_entries(
            signatures, build_entries, schema, num_entries, batch_bytes=1 << 19
        )
        collisions = materialize(collisions, "keys")
        leaders = collisions.groupBy("key").agg(F.min("doc_id").alias("leader"))
        members = (
            SaltedDataFrame(collisions, ["key"])
            .join(leaders)
            .filter(col("doc_id") != col("leader"))
        )
        return members.select("leader", "doc_id").distinct()

    def close_members(
        self, members: DataFrame, tile_rows: int, admit: PairFilter | None = None
    ) -> DataFrame:
        """Find all close pairs of members with the same ``leader`` but a different ``component``.

        Returns ``left_id`` and ``right_id``, and their components as ``source`` and ``target``.
        Each task compares two blocks of about ``tile_rows`` members. Blocks of a neighbourhood's
        largest component are never compared to each other, so a huge duplicate group has linear cost.
        """
        total_rows = col("total")
        largest_size = col("core.count")
        core_rows = when(total_rows > tile_rows, largest_size).otherwise(0)
        tiling_plans = (
            members.groupBy("leader", "component")
            .count()
            .groupBy("leader")
            .agg(
                F.max(struct("count", "component")).alias("core"),
                F.sum("count").alias("total"),
            )
            .filter(total_rows > largest_size)
            .select(
                "leader",
                when(core_rows > 0, col("core.component")).alias("core"),
                ceil(core_rows / tile_rows).alias("core_blocks"),
                ceil((total_rows - core_rows) / tile_rows).alias("blocks"),
            )
        )
        in_core = col("component") == col("core")
        num_blocks = col("blocks")
        core_block_id = num_blocks + compute_shard_id(col("core_blocks"), "doc_id")
        num_paired_blocks = num_blocks + when(in_core, 0).otherwise(col("core_blocks"))
        tiled = (
            SaltedDataFrame(members, ["leader"])
            .join(tiling_plans)
            .withColumn(
                "block",
                when(in_core, core_block_id).otherwise(
                    compute_shard_id(num_blocks, "doc_id")
                ),
            )
            .withColumn("met", explode(sequence(lit(0), num_paired_blocks - 1)))
            .withColumns(
                {"low": least("block", "met"), "high": greatest("block", "met")}
            )
        )
        return map_groups(
            tiled.select(*members.columns, "block", "low", "high"),
            ["leader", "low", "high"],
            partial(self._close_in_tile, admit=admit),
            "left_id bigint, source bigint, right_id bigint, target bigint",
        ).distinct()

    def _close_in_tile(self, tile: pa.Table, admit: PairFilter | None) -> Columns:
        tile = tile.sort_by("doc_id")
        signatures = to_byte_matrix(tile["signature"])
        components = tile["component"].to_numpy()
        low_rows, high_rows = (
            np.flatnonzero(pc.equal(tile["block"], tile[side]))
            for side in ("low", "high")
        )
        is_diagonal = tile["low"][0] == tile["high"][0]
        matches: list[Sequence[np.ndarray]] = []
        for batch_rows in np.array_split(
            low_rows, 1 + len(low_rows) * len(high_rows) // _PAIR_BATCH_SIZE
        ):
            is_candidate = components[batch_rows, None] != components[high_rows]
            if is_diagonal:
                is_candidate &= batch_rows[:, None] < high_rows
            batch_indices, high_indices = np.nonzero(is_candidate)
            pairs = np.sort(
                [batch_rows[batch_indices], high_rows[high_indices]], axis=0
            )
            pairs = pairs[:, self.is_close(*signatures[pairs])]
            matches.append(pairs[:, admit(*map(tile.take, pairs))] if admit else pairs)
        doc_ids = tile["doc_id"].to_numpy()
        return [
            column[indices]
            for indices in np.hstack(matches)
            for column in (doc_ids, components)
        ]
