"""Exact top-k search by integer inner product with MaxScore (Turtle and Flood, 1995).

Each vector dimension is a term, and each non-zero component is a posting. Terms whose combined
upper bounds are below the k-th best score are non-essential: they cannot produce a result on their
own. Only the posting lists of essential terms are scanned; the rest are probed for candidates that
can still reach that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    transform,
)

from tillstream.llm.arrays import lengths_to_offsets, find_run_starts
from tillstream.llm.tables import id_column
from tillstream.llm.tasks import (
    map_groups,
    compute_shard_count,
    compute_shard_id,
    stores_result,
    rows_to_columns,
)
from tillstream.operators.ranking import top_k
from tillstream.sources.storage import materialize_with_metrics

_INT64_INFO = np.iinfo(np.int64)
# Interval, in terms, at which the top candidates are fully scored to raise the pruning threshold.
_TERMS_PER_THRESHOLD = 32


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``weights``, the floor of ``scale`` times each ``embedding`` component.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    vector = col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(
        forall(vector, lambda x: F.abs(x) < float("inf"))
    )
    weights = transform(vector, lambda x: floor(scale * x))
    return valid_embeddings.select(id_column("vec_id"), weights.alias("weights"))


@stores_result
def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    block_rows: int = 1_024,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs require ``vec_id`` and integer ``weights``. Each task searches one shard of about
    ``shard_rows`` vectors for one block of about ``block_rows`` queries, so neither input has to
    fit in memory. The per-shard results are then merged for each query.

    Self-matches (same id) are excluded, and ties are broken by the smaller id. Shorter vectors are
    treated as zero-padded, and scores are clamped to the bigint range. Rows with a null id are
    dropped, and duplicate ids keep only the smallest vector. Other columns are ignored. A query
    with fewer than ``k`` other vectors returns all of them, so empty input returns no rows.
    """
    vectors, num_shards = _assign_partitions(vectors, shard_rows)
    queries, num_blocks = _assign_partitions(queries, block_rows)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))

    vector_columns = {
        "shard": col("part"),
        "block": explode_range(num_blocks),
        "is_query": lit(False),
    }
    query_columns = {
        "shard": explode_range(num_shards),
        "block": col("part"),
        "is_query": lit(True),
    }
    shard_matches = map_groups(
        vectors.withColumns(vector_columns)
        .union(queries.withColumns(query_columns))
        .drop("part"),
        ["shard", "block"],
        lambda tile: rows_to_columns(_search_tile(tile, k)),
        "query_id bigint, vec_id bigint, score bigint",
    )
    ranked_matches = top_k(shard_matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_matches.select("query_id", "rank", "vec_id", "score")


class Shard:
    """Inverted index over one shard of vectors, which are identified by row number."""

    def __init__(self, vectors: pa.ListArray):
        self.size = len(vectors)
        lengths = vectors.value_lengths().to_numpy()
        rows = np.repeat(np.arange(self.size), lengths)
        weights = vectors.flatten().to_numpy()
        terms = np.arange(len(weights)) - lengths_to_offsets(lengths)[rows]
        posting_indices = np.flatnonzero(weights)
        posting_indices = posting_indices[
            np.argsort(terms[posting_indices], kind="stable")
        ]
        term_starts = find_run_starts(terms[posting_indices])

        self._terms = terms[posting_indices[term_starts]]
        self._rows = np.split(rows[posting_indices], term_starts[1:])
        self._weights = np.split(weights[posting_indices], term_starts[1:])
        self._lowest = np.minimum.reduceat(weights[posting_indices], term_starts)
        self._highest = np.maximum.reduceat(weights[posting_indices], term_starts)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their scores, breaking ties by the lower row number."""
        k = min(k, self.size)
        terms, bounds = self._terms_by_bound(query)
        # Upper bound on the score contribution of the remaining terms at each position.
        remaining_bounds = np.append(np.cumsum(bounds[::-1])[::-1], 0)

        scores = np.zeros(self.size, bounds.dtype)
        threshold, num_essential = -np.inf, 0
        while (
            num_essential < len(terms) and remaining_bounds[num_essential] >= threshold
        ):
            term, weight = terms[num_essential]
            np.add.at(
                scores, self._rows[term], self._products(term, weight, scores.dtype)
            )
            num_essential += 1
            if (
                num_essential % _TERMS_PER_THRESHOLD == 0
                or num_essential == len(terms) // 2
            ):
                top_rows = np.argpartition(scores, -k)[-k:]
                remaining_scores = (
                    self._probe(*query_term, top_rows, scores.dtype)
                    for query_term in terms[num_essential:]
                )
                threshold = max(
                    threshold,
                    min(sum(remaining_scores, scores[top_rows]).min(), _INT64_INFO.max),
                )

        rows = np.arange(self.size)
        for position in range(num_essential, len(terms) + 1):
            candidate_indices = np.flatnonzero(
                scores + remaining_bounds[position] >= threshold
            )
            rows, scores = rows[candidate_indices], scores[candidate_indices]
            if position < len(terms):
                scores += self._probe(*terms[position], rows, scores.dtype)
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_indices = np.argsort(~scores, kind="stable")[:k]
        return rows[top_indices], scores[top_indices]

    def _terms_by_bound(
        self, query: np.ndarray
    ) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Return the query's (posting list index, weight) pairs and bounds, highest bound first.

        The score bounds are Python integers if a score could overflow 64 bits.
        """
        term_indices = np.flatnonzero(query[self._terms[self._terms < len(query)]])
        weights = query[self._terms[term_indices]]
        extremes = np.stack([self._lowest[term_indices], self._highest[term_indices]])
        if np.abs(extremes * weights.astype(float)).sum() >= _INT64_INFO.max / 2:
            extremes = extremes.astype(object)
        bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(-bounds, kind="stable")
        return (
            list(zip(term_indices[order].tolist(), weights[order].tolist())),
            bounds[order],
        )

    def _products(self, term: int, weight: int, dtype: np.dtype) -> np.ndarray:
        return self._weights[term].astype(dtype, copy=False) * weight

    def _probe(
        self, term: int, weight: int, rows: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        """Return a term's score contribution for ``rows`` by binary search of its posting list."""
        posting_rows = self._rows[term]
        positions = posting_rows[:-1].searchsorted(rows)
        matched_weights = self._weights[term][positions] * (
            posting_rows[positions] == rows
        )
        return matched_weights.astype(dtype, copy=False) * weight


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Deduplicate by id, add a ``part`` column, and return the rows and the partition count."""
    valid_vectors = vectors.select(
        id_column("vec_id"), col("weights").cast("array<bigint>")
    ).dropna()
    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.min("weights").alias("weights")
    )
    deduplicated, metrics = materialize_with_metrics(
        deduplicated, "vectors", rows=F.count("*")
    )
    num_partitions = compute_shard_count(metrics["rows"], rows_per_partition)
    return (
        deduplicated.withColumn("part", compute_shard_id(num_partitions, "vec_id")),
        num_partitions,
    )


def _search_tile(tile: pa.Table, k: int) -> Iterator[tuple[int, int, int]]:
    vectors = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    if not vectors.num_rows:
        return
    vec_ids = vectors["vec_id"].to_numpy()
    shard = Shard(vectors["weights"].combine_chunks())
    for query in tile.filter(tile["is_query"]).to_pylist():
        # Fetch k + 1 results because one of them may be a self-match.
        rows, scores = shard.search(np.array(query["weights"], np.int64), k + 1)
        for vec_id, score in zip(vec_ids[rows].tolist(), scores.tolist()):
            if vec_id != query["vec_id"]:
                yield query["vec_id"], vec_id, score
