"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets are merged first. Remaining pairs with close signatures become
candidates, and each edge is verified against the full shingle sets. Members are first compared with
their neighbourhood leaders, which connects most duplicates at linear cost; only pairs still in
different components are compared after that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct

from tillstream.llm.hamming import MAX_CHUNK_SYMBOLS, MultiIndex, to_byte_matrix
from tillstream.llm.minhash import (
    compute_parity_bitmap,
    hash_shingles,
    extract_shingles,
    signature,
)
from tillstream.llm.tables import id_column, utf8_column
from tillstream.llm.tasks import Columns, map_batches, stores_result, rows_to_columns
from tillstream.operators.graph import connected_components
from tillstream.operators.joins import SaltedDataFrame
from tillstream.sources.storage import materialize

_SUMMARY_COLUMNS = ("n_shingles", "signature", "parity")
_SUMMARY_SCHEMA = (
    "doc_id bigint, digest binary, n_shingles bigint, signature binary, parity binary"
)
_MAX_CHUNKS = 64


@stores_result
def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-6,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``min_percent`` percent.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept``. There are no false positive edges. A pair exactly at the threshold is
    missed with probability at most ``miss_rate``, and more similar pairs far less often.

    Text that is null or has no words produces no shingles and matches nothing. Rows with a null id
    are dropped. Rows with a duplicate id each produce an output row in the same component. Other
    columns are ignored. Texts are compared without truncation, and empty input returns no rows.
    """
    similarity = _Similarity(
        shingle_words, min_percent, choose_index(min_percent, miss_rate)
    )
    texts = documents.select(id_column(), utf8_column()).dropna(subset="doc_id")
    summaries = materialize(
        map_batches(texts, similarity.summarize, _SUMMARY_SCHEMA), "summaries"
    )
    grouped_summaries = summaries.filter(col("n_shingles") > 0).groupBy(
        "digest", *_SUMMARY_COLUMNS
    )
    sets = materialize(grouped_summaries.agg(F.min("doc_id").alias("doc_id")), "sets")

    labelled_sets = materialize(
        _find_set_components(sets, texts, similarity, tile_rows), "labels"
    )
    component_ids = labelled_sets.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    digest_components = (
        SaltedDataFrame(labelled_sets, ["component"])
        .join(component_ids)
        .select("digest", "component_id")
    )
    component_id = coalesce("component_id", "doc_id")
    return (
        SaltedDataFrame(summaries, ["digest"])
        .join(digest_components, "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )
    )


def choose_index(min_percent: int, miss_rate: float) -> MultiIndex:
    """Choose an index within ``miss_rate``, preferring more selective keys, then fewer chunks."""
    mismatch_prob = 1 - min_percent / 100
    for chunk_symbols, num_chunks in product(
        range(MAX_CHUNK_SYMBOLS, 1, -1), range(1, _MAX_CHUNKS + 1)
    ):
        index = MultiIndex(num_chunks, chunk_symbols)
        false_negative_rate = sum(
            math.comb(index.length, n)
            * mismatch_prob**n
            * (1 - mismatch_prob) ** (index.length - n)
            for n in range(index.max_distance + 1, index.length + 1)
        )
        if false_negative_rate <= miss_rate:
            return index
    raise ValueError(
        f"a similarity of {min_percent} percent is too low to be found reliably"
    )


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    min_percent: int
    index: MultiIndex

    def summarize(self, batch: pa.RecordBatch) -> Columns:
        def summarize_document(doc_id: int, text: bytes) -> tuple:
            hashes = hash_shingles(text, self.shingle_words)
            sketches = (
                signature(hashes, self.index.length),
                compute_parity_bitmap(hashes),
            )
            return (
                doc_id,
                xxhash.xxh3_128_digest(hashes),
                len(hashes),
                *map(bytes, sketches),
            )

        return rows_to_columns(map(summarize_document, *batch.to_pydict().values()))

    def is_possible(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a mask that is False only for pairs ruled out by set sizes or parity bitmaps."""
        sizes = [side["n_shingles"].to_numpy() for side in (left, right)]
        differing_bits = np.bitwise_count(
            to_byte_matrix(left["parity"]) ^ to_byte_matrix(right["parity"])
        )
        min_difference = np.maximum(
            differing_bits.sum(axis=1, dtype=np.int64), abs(sizes[0] - sizes[1])
        )
        return (100 + self.min_percent) * min_difference <= (
            100 - self.min_percent
        ) * sum(sizes)

    def close_to_leader(self, batch: pa.RecordBatch) -> Columns:
        sides = [pa.Table.from_struct_array(batch[side]) for side in ("left", "right")]
        is_close = self.index.is_close(
            *(to_byte_matrix(side["signature"]) for side in sides)
        )
        candidates = batch.filter(is_close & self.is_possible(*sides))
        return candidates["leader"], candidates["doc_id"]

    def confirmed(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        for source, target, *texts in zip(*batch.to_pydict().values()):
            left, right = (extract_shingles(text, self.shingle_words) for text in texts)
            overlap = len(left & right)
            if overlap and 100 * overlap >= self.min_percent * (
                len(left) + len(right) - overlap
            ):
                yield source, target


def _find_set_components(
    sets: DataFrame, texts: DataFrame, similarity: _Similarity, tile_rows: int
) -> DataFrame:
    """Return each distinct set's ``doc_id``, ``digest`` and ``component`` (any member's id)."""
    members = _members(sets, similarity.index)
    candidate_ids = members.select(
        explode(array("leader", "doc_id")).alias("doc_id")
    ).distinct()
    texts = texts.join(candidate_ids.hint("shuffle_hash"), "doc_id").distinct()
    texts = materialize(texts, "texts")

    leader_summaries = sets.select(
        col("doc_id").alias("leader"), struct(*_SUMMARY_COLUMNS).alias("left")
    )
    member_summaries = members.select(
        "leader", "doc_id", struct(*_SUMMARY_COLUMNS).alias("right")
    )
    leader_pairs = map_batches(
        SaltedDataFrame(member_summaries, ["leader"]).join(leader_summaries),
        similarity.close_to_leader,
        "left_id bigint, right_id bigint",
    ).withColumns({"source": col("left_id"), "target": col("right_id")})
    initial_components = connected_components(
        _links(leader_pairs, texts, similarity)
    ).toDF("doc_id", "component")

    def add_initial_component(df: DataFrame) -> DataFrame:
        labelled = df.join(initial_components, "doc_id", "left")
        return labelled.withColumn("component", coalesce("component", "doc_id"))

    members = materialize(add_initial_component(members), "members")
    cross_component_pairs = similarity.index.close_members(
        members, tile_rows, similarity.is_possible
    )
    merged_components = connected_components(
        _links(cross_component_pairs, texts, similarity)
    ).toDF("component", "merged")
    joined = SaltedDataFrame(add_initial_component(sets), ["component"]).join(
        merged_components, "left"
    )
    return joined.select(
        "doc_id", "digest", coalesce("merged", "component").alias("component")
    )


@stores_result
def _members(sets: DataFrame, index: MultiIndex) -> DataFrame:
    return index.neighbourhoods(sets).join(sets.drop("digest"), "doc_id")


def _links(
    candidates: DataFrame, texts: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return (``source``, ``target``) edges for candidate pairs that meet the Jaccard threshold."""
    pairs = materialize(candidates, "candidates")
    for side in ("left", "right"):
        pairs = SaltedDataFrame(pairs, [f"{side}_id"]).join(
            texts.toDF(f"{side}_id", side)
        )
    return map_batches(
        pairs.select("source", "target", "left", "right"),
        lambda batch: rows_to_columns(similarity.confirmed(batch)),
        "source bigint, target bigint",
    )
