"""BM25 ranking of documents for a batch of queries.

The best matches are exact, yet no query is paired with all the documents it matches. A document
that has just one of a query's tokens can only place if it also places for that token alone, and
these lists are computed once per token. Documents with two or more come from an overlap join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    log,
    map_from_arrays,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillstream.operators.joins import LookupTable
from tillstream.operators.overlap import (
    prefilter_overlap_candidates,
    overlaps,
    explode_token_pairs,
)
from tillstream.operators.ranking import top_k
from tillstream.search.documents import unpivot_text_fields, is_first_posting, postings
from tillstream.search.queries import QueryBatch, to_query_table
from tillstream.sources.storage import materialize, materialize_with_metrics

# BM25's saturation of repeated tokens and its correction for text length.
K1 = 1.2
B = 0.75
# Scores are compared at this precision, so that the order of summing cannot decide a rank.
SCORE_DECIMALS = 6


def idf(docs: Column, total_docs: Column) -> Column:
    """The weight of a token that ``docs`` out of ``total_docs`` documents contain."""
    return log(1 + (total_docs - docs + 0.5) / (docs + 0.5))


def score_ordering() -> list[Column]:
    """The order of search results."""
    return [F.round("score", SCORE_DECIMALS).desc(), col("doc_id").asc()]


@dataclass(frozen=True)
class FieldStats:
    """How many documents have a token in a field, and how many tokens they have there in all."""

    docs: int
    tokens: int


class FieldIndex:
    """Postings with the ``field`` that they come from, and the sizes of those fields.

    Tokens that nobody searches for may be left out, but a token's postings must be complete.
    """

    def __init__(self, field_postings: DataFrame, sizes: Mapping[str, FieldStats]):
        def per_field(values: list[int]) -> Column:
            by_name = map_from_arrays(lit(list(sizes)), lit(values))
            return by_name[col("field")].cast("bigint")

        self.postings = field_postings
        self._total_docs = per_field([size.docs for size in sizes.values()])
        total_tokens = per_field([size.tokens for size in sizes.values()])
        self._mean_length = try_divide(total_tokens, self._total_docs)

    @classmethod
    def build(cls, documents: DataFrame, fields: Sequence[str]) -> FieldIndex:
        """Index some text fields of the documents into scratch space, in one pass."""
        measures = {}
        for name in fields:
            is_counted = (col("field") == name) & is_first_posting()
            measures[f"{name}_docs"] = count_if(is_counted)
            measures[f"{name}_tokens"] = F.sum(when(is_counted, col("length")))
        stored, totals = materialize_with_metrics(
            postings(unpivot_text_fields(documents, fields), "text"),
            "postings",
            **measures,
        )
        sizes = {
            f: FieldStats(totals[f"{f}_docs"], totals[f"{f}_tokens"] or 0)
            for f in fields
        }
        return cls(stored, sizes)

    def term_stats(self) -> DataFrame:
        """Per field and token: its documents and occurrences, the field's totals, and its idf."""
        counts = self.postings.groupBy("field", "token").agg(
            count("*").alias("docs"), F.sum("frequency").alias("occurrences")
        )
        totals = {"total_docs": self._total_docs, "mean_length": self._mean_length}
        return counts.withColumns(totals).withColumn(
            "idf", idf(col("docs"), col("total_docs"))
        )

    @staticmethod
    def score() -> Column:
        """BM25 from the columns ``idf``, ``frequency``, ``length`` and ``mean_length``."""
        return _bm25(*map(col, ("idf", "frequency", "length", "mean_length")))

    def weights(self, words: DataFrame | None = None) -> LookupTable:
        """(field, token, idf, mean_length) of all tokens or of the given ones, computed once."""
        weights = self.term_stats().select("field", "token", "idf", "mean_length")
        if words is not None:
            wanted = words.select("token").distinct()
            weights = weights.join(wanted.hint("merge"), "token", "left_semi")
        return LookupTable.store(weights, "weights")

    def scored(self, words: DataFrame | LookupTable | None = None) -> DataFrame:
        """(field, token, idf, doc_id, score) of all postings, or of those of the given tokens.

        A caller that already has the tokens' ``weights`` passes those instead.
        """
        weights = words if isinstance(words, LookupTable) else self.weights(words)
        return self._weighted(self.postings, weights)

    def best_matches(
        self,
        queries: QueryBatch,
        k: int,
        fields: Sequence[str],
        texts: DataFrame | None = None,
    ) -> DataFrame:
        """Each query's ``k`` best documents with any of its tokens, by their best field.

        An index that keeps its ``texts`` (field, doc_id, and ``words``: all tokens, ascending)
        should pass them. Queries of two tokens are then scored as the texts are read, and token
        sets are made only of long texts and of those with two tokens of a longer query.
        """
        is_searched = col("field").isin(*fields)
        weights = self.weights(queries.vocabulary)
        scored = self.scored(weights).filter(is_searched)
        leaders = LookupTable.store(
            top_k(scored, ["token", "field"], score_ordering(), k), "leaders"
        )
        single = leaders.join_to(queries.words, ["token"])
        asked = materialize(_build_query_token_sets(single, k), "query-sets")
        columns = ["query_key", "doc_id", "score"]
        found = single.select(*columns)
        if texts is not None:
            texts = texts.filter(is_searched).withColumn(
                "tokens", array_distinct("words")
            )
            found = found.union(
                self._pair_scores(asked, weights, texts).select(*columns)
            )
            paired = prefilter_overlap_candidates(
                asked.filter(F.size("tokens") > 2), texts
            )
            paired = materialize(paired, "paired-texts").dropDuplicates(
                ["doc_id", "field"]
            )
            scored = self._weighted(_count_term_frequencies(paired), weights)
        sets = materialize(_build_scored_token_sets(scored, k), "token-sets")
        several = overlaps(asked, sets)

        candidates = (
            found.unionByName(
                several.withColumnRenamed("weight", "score").select(*columns)
            )
            .groupBy("query_key", "doc_id")
            .agg(F.max("score").alias("score"))
        )
        return queries.for_every_text(
            top_k(candidates, ["query_key"], score_ordering(), k)
        )

    def _weighted(self, rows: DataFrame, weights: LookupTable) -> DataFrame:
        weighted = weights.join_to(rows, ["field", "token"])
        return weighted.select(
            "field", "token", "idf", "doc_id", self.score().alias("score")
        )

    def _pair_scores(
        self, sets: DataFrame, weights: LookupTable, texts: DataFrame
    ) -> DataFrame:
        """The ``score`` of each short text that has both of a query's only two known tokens."""
        words = sets.filter(F.size("tokens") == 2).withColumn(
            "token", explode("tokens")
        )
        known = weights.join_to(words, ["token"]).groupBy("query_key", "field")
        asked = known.agg(
            count("*").alias("known"),
            F.min("token").alias("first"),
            F.max("token").alias("second"),
            min_by("idf", "token").alias("first_idf"),
            max_by("idf", "token").alias("second_idf"),
        )
        pairs = LookupTable.store(
            asked.filter(col("known") == 2).drop("known"), "pairs"
        )
        length = F.size("words")
        first, second = (
            _bm25(
                col(f"{token}_idf"),
                length - F.size(array_remove("words", col(token))),
                length,
                self._mean_length,
            )
            for token in ("first", "second")
        )
        met = pairs.join_to(explode_token_pairs(texts), ["first", "second", "field"])
        return met.withColumn("score", first + second)


def _bm25(
    weight: Column, frequency: Column, length: Column, mean_length: Column
) -> Column:
    damping = K1 * (1 - B + B * length / mean_length)
    return weight * (K1 + 1) * frequency / (frequency + damping)


def _count_term_frequencies(texts: DataFrame) -> DataFrame:
    """The postings, without positions, of texts whose ``words`` are ascending."""
    words, length = col("words"), F.size("words")
    places = transform(words, lambda _, place: place)
    starts = F.filter(
        places, lambda place: ~words[place].eqNullSafe(get(words, place - 1))
    )

    def posting(start: Column, number: Column) -> Column:
        end = coalesce(get("starts", number + 1), length)
        return struct(words[start].alias("token"), (end - start).alias("frequency"))

    measured = texts.withColumns({"starts": starts, "length": length})
    return measured.select(
        "field", "doc_id", "length", inline(transform("starts", posting))
    )


def _build_query_token_sets(single: DataFrame, k: int) -> DataFrame:
    """Each query's known ``tokens``, and as ``spare`` those that cannot place a document.

    These are its weakest tokens, whose best scores together stay below what ``k`` documents already
    reach with a single token. If the commonest token is not among them, it alone is spared.
    Queries with fewer than two known tokens are left out.
    """
    rank, score = col("rank"), col("score")
    bounds = single.filter(rank.isin(1, k))
    per_token = bounds.groupBy("query_key", "token").agg(
        F.max(score).alias("best"),
        F.max(when(rank == k, score)).alias("reached"),
        F.min("idf").alias("idf"),
    )
    query = Window.partitionBy("query_key")
    together = (
        F.sum("best").over(query.orderBy("best", "token")) + 2 * 10**-SCORE_DECIMALS
    )
    weak = when(together < F.max("reached").over(query), col("token"))
    weakest = collect_list("weak")
    commonest = F.min(struct("idf", "token"))["token"]
    spare = when(array_contains(weakest, commonest), weakest).otherwise(
        array(commonest)
    )
    return (
        per_token.withColumn("weak", weak)
        .groupBy("query_key")
        .agg(sort_array(collect_list("token")).alias("tokens"), spare.alias("spare"))
        .filter(F.size("tokens") >= 2)
    )


def _build_scored_token_sets(scored: DataFrame, k: int) -> DataFrame:
    """Each text's searched tokens and their scores. Of identical ones, only ``k`` can place."""
    entries = sort_array(collect_list(struct("token", "score")))
    # Sorting goes by the first eight bytes where it can, and those of all ids are alike.
    sets = (
        scored.groupBy(xxhash64("doc_id").alias("hash"), "field", "doc_id")
        .agg(entries.alias("entries"))
        .filter(F.size("entries") >= 2)
        .withColumn("hash", xxhash64("entries"))
    )
    return top_k(sets, ["hash", "field", "entries"], ["doc_id"], k).select(
        "field",
        "doc_id",
        col("entries.token").alias("tokens"),
        col("entries.score").alias("weights"),
    )


def search(
    documents: DataFrame,
    queries: str | DataFrame,
    fields: Sequence[str] = ("name",),
    k: int = 10,
) -> DataFrame:
    """Answer one query, or a table with a ``query_text`` column.

    Returns ``query_text``, ``rank``, the columns of the document, and its ``score``.
    """
    batch = QueryBatch(to_query_table(documents.sparkSession, queries))
    best = FieldIndex.build(documents, fields).best_matches(batch, k, fields)
    return best.join(documents, "doc_id").select(
        "query_text", "rank", *documents.columns, "score"
    )
