"""Search with boolean, field, range, phrase, wildcard and fuzzy query syntax.

``a b`` matches any term; ``a AND b`` or ``+a +b`` requires all; ``-a`` or ``NOT a`` excludes one;
``category:a`` searches a field other than the name, including ``id:a1`` and ``price:4.5``;
``price:[3 TO 4.5]`` is an inclusive price range, with ``*`` for an open bound; ``"a b"`` is a
phrase; ``a*`` and ``a?c`` are wildcards; ``a~`` or ``a~1`` is a fuzzy match; ``a^2`` boosts by 2;
``(a b) AND c`` groups clauses to any depth. A query with only exclusions returns no results.

Queries are parsed into one row per clause. Each distinct clause is joined with the postings once,
for all queries that use it, and groups are then evaluated bottom-up by aggregation.

Clauses and their matches compress so well that file size underestimates their size in memory, and
Spark would broadcast millions of rows. Their joins therefore use a sort-merge hint; only a
``LookupTable``, which is sized uncompressed, may be broadcast.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    lower,
    md5,
    struct,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tillstream.functions.text import tokens
from tillstream.operators.joins import LookupTable
from tillstream.operators.ranking import explode_rank_range, top_k
from tillstream.search import clauses as clause_syntax
from tillstream.search.documents import TEXT_FIELDS, unpivot_text_fields
from tillstream.search.listed import (
    PREDICATE_KEY,
    MatchList,
    rank_matches_by_score,
    rank_matches_by_price,
)
from tillstream.search.patterns import find_matching_tokens, normalize_wildcard
from tillstream.search.queries import QueryBatch, to_query_table
from tillstream.search.relevance import FieldIndex, score_ordering
from tillstream.search.words import find_phrase_positions
from tillstream.sources.storage import materialize, materialize_with_metrics

# Pickle the parser by value so that executors can parse queries without this package installed.
cloudpickle.register_pickle_by_value(clause_syntax)

DEFAULT_FIELD = "name"
FIELDS = (*TEXT_FIELDS, "id", "price")
_CHECKPOINT_INTERVAL = 6


def expert_search(
    documents: DataFrame, queries: str | DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` documents per query, with the same schema as ``relevance.search``."""
    texts = (
        to_query_table(documents.sparkSession, queries)
        .select("query_text")
        .dropna()
        .distinct()
    )
    # Key by a hash to avoid copying long query text to every clause and match.
    texts = materialize(
        texts.withColumn("query_id", unhex(md5("query_text"))), "queries"
    )
    is_price_range = (col("kind") == "range") & (col("field") == "price")
    clauses, metrics = materialize_with_metrics(
        _annotate_clauses(
            texts.select("query_id", inline(_parse_query(col("query_text"))))
        ),
        "clauses",
        deepest=F.max("depth"),
        ranges=bool_or(is_price_range),
        **{name: bool_or(col("field") == name) for name in FIELDS},
    )
    fields = [name for name in FIELDS if metrics[name] or name == DEFAULT_FIELD]
    derived = {"id": col("product_id"), "price": _price_token(col("price"))}
    searchable = documents.withColumns(
        {name: derived[name] for name in derived.keys() & fields}
    )
    index = FieldIndex.build(searchable, fields)

    advanced = clauses.where("not is_plain")
    leaves = advanced.where(col("kind") != "group")
    predicates = leaves.groupBy(*PREDICATE_KEY).agg(
        bool_and("is_alone").alias("is_alone")
    )
    matches = _score_word_matches(predicates, index, k).unionByName(
        _score_phrase_matches(
            predicates, index, unpivot_text_fields(searchable, fields)
        )
    )
    lists = [rank_matches_by_score(matches)]
    if metrics["ranges"]:
        lists.append(rank_matches_by_price(predicates.where(is_price_range), documents))
    scores = _evaluate_clauses(
        advanced, _match_leaf_clauses(leaves, lists, k), metrics["deepest"] or 0
    )
    ranked = top_k(scores, ["query_id"], score_ordering(), k)
    advanced_hits = texts.join(ranked.hint("merge"), "query_id").drop("query_id")

    plain = QueryBatch(
        texts.join(clauses.where("is_plain").hint("merge"), "query_id", "left_semi")
    )
    top_hits = advanced_hits.unionByName(index.best_matches(plain, k, [DEFAULT_FIELD]))
    hits = top_hits.join(documents.hint("merge"), "doc_id")
    return hits.select("query_text", "rank", *documents.columns, "score")


def _parse_query(query: Column) -> Column:
    return_type = ArrayType(StructType.fromDDL(clause_syntax.CLAUSE_SCHEMA))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def parse_batch(queries: pa.Array) -> pa.Array:
        rows = [
            clause_syntax.parse_clauses(text, DEFAULT_FIELD)
            for text in queries.to_pylist()
        ]
        return pa.array(rows, arrow_type)

    return parse_batch(query)


def _price_token(price: Column) -> Column:
    """Encode a price as one token, replacing the minus sign and decimal point with underscores."""
    return translate(price.try_cast("decimal(20,10)").cast("string"), "-.", "__")


def _annotate_clauses(clauses: DataFrame) -> DataFrame:
    """Add each group's required clause count and each query's fast-path flags to the clauses."""
    query_window = Window.partitionBy("query_id")
    is_plain_word = (
        (col("kind") == "word")
        & (col("role") == "optional")
        & (col("field") == DEFAULT_FIELD)
        & (col("boost") == 1)
    )
    required_count = count_if(col("role") == "required")
    is_searchable = col("kind").isin("group", "wildcard") | (F.size(tokens("text")) > 0)
    is_price = (col("field") == "price") & (col("kind") == "word")
    price_token = when(is_price, _price_token(col("text")))
    return clauses.where(is_searchable).withColumns(
        {
            "text": lower(coalesce(price_token, normalize_wildcard(col("text")))),
            "is_plain": bool_and(is_plain_word).over(query_window),
            "is_alone": count("*").over(query_window) == 1,
            "required": required_count.over(Window.partitionBy("query_id", "parent")),
        }
    )


def _evaluate_clauses(
    clauses: DataFrame, leaf_matches: DataFrame, max_depth: int
) -> DataFrame:
    """Evaluate the clause tree bottom-up and return (query_id, doc_id, score) for each match."""
    if max_depth:
        leaf_matches = materialize(leaf_matches, "satisfied-clauses")
    groups = _evaluate_groups(leaf_matches.where(col("depth") == max_depth))
    for depth in reversed(range(max_depth)):
        if (max_depth - depth) % _CHECKPOINT_INTERVAL == 0:
            groups = materialize(groups, "satisfied-groups")
        subgroups = clauses.join(groups.hint("merge"), ["query_id", "node"])
        groups = _evaluate_groups(
            leaf_matches.where(col("depth") == depth).unionByName(subgroups)
        )
    return groups.drop("node")


def _evaluate_groups(clause_matches: DataFrame) -> DataFrame:
    """Return the documents that match all of a group's required clauses and no excluded ones."""
    role = col("role")
    is_match = (count_if(role == "required") == F.max("required")) & bool_and(
        role != "excluded"
    )
    return (
        clause_matches.groupBy("query_id", col("parent").alias("node"), "doc_id")
        .agg(is_match.alias("holds"), F.sum(col("score") * col("boost")).alias("score"))
        .where("holds")
        .drop("holds")
    )


def _match_leaf_clauses(
    leaves: DataFrame, lists: Sequence[MatchList], k: int
) -> DataFrame:
    """Join leaf clauses to matching documents, limited to each query's top ``k`` candidates.

    Each clause contributes up to ``reach`` of its top matches as candidates. A clause with more
    matches than that is then probed for only its query's candidates.
    """
    ranges = _union(
        source.runs.withColumn("list", lit(i)) for i, source in enumerate(lists)
    )
    with_sizes = leaves.join(ranges.hint("merge"), PREDICATE_KEY, "left").fillna(
        0, ["size"]
    )
    with_limits = materialize(
        with_sizes.withColumn("reach", _candidate_limit(k)), "clause-reach"
    )
    subsets = [
        (source, with_limits.where(col("list") == i)) for i, source in enumerate(lists)
    ]

    start = col("first_place")
    limit = col("reach")
    fetched = _union(
        explode_rank_range(subset, start, limit, "place").join(
            source.places.hint("merge"), "place"
        )
        for source, subset in subsets
    )
    candidates = fetched.select("query_id", "doc_id").distinct().hint("merge")
    probed = (
        source.probe(subset.where("reach < size").join(candidates, "query_id"))
        for source, subset in subsets
    )
    matches = _union([fetched.where("reach = size"), *probed])
    return matches.select(*leaves.columns, "doc_id", "score")


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _candidate_limit(k: int) -> Column:
    """Return how many of a clause's ``size`` matches are needed to find its query's top ``k``.

    If the query has a selective required clause at the top level, its matches are sufficient.
    Otherwise the least selective clause needs only ``k`` more matches than all others combined: at
    least ``k`` of those match no other clause, and they outrank its remaining matches. Range
    matches are not sorted by score, so they are never truncated.
    """
    window = Window.partitionBy("query_id")
    size = col("size")
    role = col("role")
    clause = struct(size, "node")
    smallest = F.min(when((col("depth") == 0) & (role == "required"), clause)).over(
        window
    )
    largest = F.max(when((role != "excluded") & (col("kind") != "range"), clause)).over(
        window
    )
    limit = F.sum(size).over(window) - coalesce(largest["size"], lit(0)) + k
    return (
        when(role == "excluded", 0)
        .when(smallest["size"] <= limit, when(clause == smallest, size).otherwise(0))
        .when(clause == largest, least(size, limit))
        .otherwise(size)
    )


def _score_word_matches(predicates: DataFrame, index: FieldIndex, k: int) -> DataFrame:
    """Score the documents that match each word, wildcard or fuzzy predicate.

    A pattern used only in single-clause queries needs just the top ``k`` documents per token.
    """
    kind = col("kind")
    word_tokens = explode(array_distinct(tokens("text"))).alias("token")
    exact = predicates.where(kind == "word").select(
        "*", word_tokens, lit(1.0).alias("fit")
    )
    expanded = find_matching_tokens(
        predicates.where(kind.isin("wildcard", "fuzzy")), index.term_stats()
    )
    top_k_only = col("is_alone") & (kind != "word")
    terms = materialize(
        exact.unionByName(expanded).withColumn("only_best", top_k_only), "tokens"
    )

    # Wildcard matches have a constant score, so they are ranked by document id alone.
    lookup_key = ["token", "field", "kind", "only_best"]
    scored = (
        LookupTable.store(terms.select(*lookup_key).distinct(), "requests")
        .join_to(index.scored(terms), ["field", "token"])
        .withColumn("score", when(kind == "wildcard", 1.0).otherwise(col("score")))
    )
    top_hits = top_k(scored.where("only_best"), lookup_key, score_ordering(), k).drop(
        "rank"
    )
    term_score = col("score") * col("fit")
    return (
        terms.join(
            scored.where("not only_best").unionByName(top_hits).hint("merge"),
            lookup_key,
        )
        .groupBy(*PREDICATE_KEY, "doc_id")
        .agg(
            when(kind == "word", F.sum(term_score))
            .otherwise(F.max(term_score))
            .alias("score")
        )
    )


def _score_phrase_matches(
    predicates: DataFrame, index: FieldIndex, texts: DataFrame
) -> DataFrame:
    """Score each phrase as a single term whose IDF is the sum of its tokens' IDFs."""
    weights = (
        predicates.where(col("kind") == "phrase")
        .withColumn("phrase", tokens("text"))
        .withColumn("token", explode("phrase"))
        .join(index.term_stats().hint("merge"), ["field", "token"])
        .groupBy(*PREDICATE_KEY, "phrase", "mean_length")
        .agg(F.sum("idf").alias("idf"))
    )
    words = tokens("text").alias("words")
    texts = texts.select("doc_id", col("field").alias("in_field"), words)
    positions = find_phrase_positions(
        texts.withColumn("length", F.size("words")), weights
    )
    return (
        positions.where(col("in_field") == col("field"))
        .groupBy(*PREDICATE_KEY, "doc_id", "idf", "length", "mean_length")
        .agg(count("*").alias("frequency"))
        .select(*PREDICATE_KEY, "doc_id", index.score().alias("score"))
    )
