"""Store the matches of many clauses as contiguous rank ranges in one globally ranked list.

A query can then fetch a prefix of a clause's range, or probe a clause for a few documents. Both
are equi-joins, and neither duplicates all matches of a common clause for each query that uses it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, split, when

from tillstream.operators.ranking import global_rank
from tillstream.search.relevance import score_ordering

# Columns that determine what a clause matches. Highest cardinality first, which sorts fastest.
PREDICATE_KEY = ["text", "kind", "field", "edits"]


@dataclass(frozen=True)
class MatchList:
    """Globally ranked matches, with one rank range per predicate.

    ``runs`` holds each predicate's ``first_place`` and ``size``. ``places`` maps each ``place``
    (global rank) to a ``doc_id`` and ``score``. ``probe`` keeps the rows whose ``doc_id`` matches
    their predicate, and adds the ``score``.
    """

    runs: DataFrame
    places: DataFrame
    probe: Callable[[DataFrame], DataFrame]


def rank_matches_by_score(matches: DataFrame) -> MatchList:
    """Rank (predicate, ``doc_id``, ``score``) rows by descending score within each predicate."""
    ranked = global_rank(matches, [*PREDICATE_KEY, *score_ordering()], "place")
    return MatchList(
        _compute_rank_ranges(ranked),
        ranked.drop(*PREDICATE_KEY),
        lambda candidates: candidates.join(
            ranked.hint("merge"), [*PREDICATE_KEY, "doc_id"]
        ),
    )


def rank_matches_by_price(ranges: DataFrame, documents: DataFrame) -> MatchList:
    """Rank documents by price for ranges whose ``text`` holds the lower and upper bound in cents.

    The bounds are sorted together with the documents, so overlapping ranges share ranks and each
    document appears once. The size of a rank range also counts the boundary rows within it.
    All matches score 1, and a null price matches no range.
    """
    low, high = (split("text", " ")[i].try_cast("bigint") for i in (0, 1))
    cents = (col("price") * 100).alias("cents")
    prices = documents.select("doc_id", cents, lit(1.0).alias("score")).dropna()
    bounds = ranges.select(*PREDICATE_KEY, explode(lit([-1, 1])).alias("side")).filter(
        low <= high
    )
    bounds = bounds.withColumn("cents", when(col("side") < 0, low).otherwise(high))
    combined = prices.withColumn("side", lit(0)).unionByName(
        bounds, allowMissingColumns=True
    )
    ranked = global_rank(combined, ["cents", "side", "doc_id", "text"], "place")
    ranked_docs = ranked.filter(col("side") == 0).select("place", *prices.columns)
    is_in_range = col("cents").between(low, high)
    return MatchList(
        _compute_rank_ranges(ranked.filter(col("side") != 0)),
        ranked_docs,
        lambda candidates: candidates.join(ranked_docs.hint("merge"), "doc_id").filter(
            is_in_range
        ),
    )


def _compute_rank_ranges(ranked: DataFrame) -> DataFrame:
    size = F.max("place") - F.min("place") + 1
    return ranked.groupBy(*PREDICATE_KEY).agg(
        F.min("place").alias("first_place"), size.alias("size")
    )
