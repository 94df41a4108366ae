"""Phrase search, prefix search and spelling suggestions over product names."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    md5,
    overlay,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillstream.functions.text import tokens
from tillstream.operators.joins import LookupTable
from tillstream.operators.ranking import top_k
from tillstream.sources.storage import materialize_with_metrics

# Maximum number of tokens per n-gram in a phrase lookup.
_NGRAM_SIZE = 3


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return each ``token`` in the product names with its document frequency, ``docs``."""
    doc_tokens = documents.select(
        explode(array_distinct(tokens("name"))).alias("token")
    )
    return doc_tokens.groupBy("token").agg(count("*").alias("docs"))


def find_phrase_positions(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join texts (``words``) to the phrases (``phrase``) they contain, per start ``position``.

    The remaining columns on each side must form a unique key. Phrases are split into n-grams, which
    are far more selective than single tokens, and match where all n-grams imply the same start.
    """
    text_keys = texts.drop("words").columns
    phrase_keys = phrases.drop("phrase").columns
    phrase_length = size("phrase")

    def build_ngram(start: Column) -> Column:
        # The last n-gram overlaps the previous one instead of being truncated.
        offset = greatest(least(start, phrase_length - _NGRAM_SIZE), lit(0))
        text = array_join(F.slice("phrase", offset + 1, _NGRAM_SIZE), " ")
        return struct(offset.alias("offset"), text.alias("piece"))

    starts = sequence(lit(0), phrase_length - 1, lit(_NGRAM_SIZE))
    phrase_ngrams = phrases.filter(phrase_length > 0).select(
        *phrase_keys,
        size(starts).alias("pieces"),
        inline(transform(starts, build_ngram)),
    )
    matches = LookupTable.store(phrase_ngrams, "phrases").join_to(
        _explode_ngrams(texts), ["piece"]
    )
    position = (col("place") - col("offset")).alias("position")
    match_counts = matches.groupBy(*text_keys, *phrase_keys, "pieces", position).count()
    return match_counts.filter(col("count") == col("pieces")).drop("count", "pieces")


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram (``piece``) with its start index (``place``)."""
    shifted = (
        F.slice("words", n + 1, size("words")).alias(f"w{n}")
        for n in range(_NGRAM_SIZE)
    )
    windows = texts.select("*", posexplode(arrays_zip(*shifted)).alias("place", "run"))
    words = (col("run")[f"w{n}"] for n in range(_NGRAM_SIZE))
    ngrams = accumulate(words, lambda acc, word: concat(acc, lit(" "), word))
    return windows.withColumn("piece", explode(array(*ngrams))).drop("words", "run")


def find_phrase_matches(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Match each double-quoted query to documents whose name contains its tokens consecutively."""
    query_text = col("query_text")
    quoted = (
        queries.filter(query_text.startswith('"') & query_text.endswith('"'))
        .select(query_text)
        .distinct()
    )
    names = documents.select("doc_id", "product_id", tokens("name").alias("words"))
    matches = find_phrase_positions(
        names, quoted.withColumn("phrase", tokens(query_text))
    )
    return matches.groupBy("query_text", "doc_id", "product_id").agg(
        count("*").cast("int").alias("occurrences"),
        F.min("position").alias("first_position"),
    )


def find_prefix_matches(
    documents: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Return the document count and ``k`` most frequent completions for each ``word*`` query."""
    query_text = col("query_text")
    prefixes = (
        queries.filter(query_text.endswith("*"))
        .select(query_text, get(tokens(query_text), 0).alias("prefix"))
        .filter(lower(query_text) == concat("prefix", lit("*")))
        .distinct()
    )
    prefixes, max_length = _materialize_with_max_length(prefixes, "prefix")
    lengths = sequence(lit(1), least(F.length("token"), lit(max_length)))
    edge_ngrams = (
        vocabulary(documents)
        .withColumn("length", explode(lengths))
        .select(left("token", "length").alias("prefix"), "token", "docs")
    )
    candidates = LookupTable.store(
        edge_ngrams.join(prefixes, "prefix", "left_semi"), "completions"
    )

    doc_tokens = documents.select("doc_id", explode(tokens("name")).alias("token"))
    hit_counts = (
        candidates.join_to(doc_tokens, ["token"])
        .groupBy("prefix")
        .agg(count_distinct("doc_id").alias("hits"))
    )
    completions = (
        top_k(candidates.table, ["prefix"], [desc("docs"), "token"], k)
        .groupBy("prefix")
        .agg(
            sort_array(collect_list(struct("rank", "token")))["token"].alias(
                "completions"
            )
        )
    )
    return prefixes.join(
        hit_counts.join(completions, "prefix"), "prefix", "left"
    ).select(
        "query_text",
        coalesce("hits", lit(0)).alias("hits"),
        coalesce("completions", array()).alias("completions"),
    )


def _materialize_with_max_length(df: DataFrame, text_col: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute the maximum ``text_col`` length, used to prune candidates."""
    materialized, metrics = materialize_with_metrics(
        df, "words", longest=F.max(F.length(text_col))
    )
    return materialized, metrics["longest"] or 1


def suggest_spellings(
    documents: DataFrame, queries: DataFrame, min_length: int = 4
) -> DataFrame:
    """Suggest the most frequent catalog token at edit distance 1 from each unknown query token.

    Each catalog token is indexed by itself and by every pattern that replaces one character with a
    wildcard, keeping only the best token per pattern. Query tokens are then joined on their few
    single-edit patterns, which avoids pairwise comparison.
    """
    vocab, max_vocab_length = _materialize_with_max_length(
        vocabulary(documents), "token"
    )
    query_tokens = queries.select(
        explode(array_distinct(tokens("query_text"))).alias("token")
    )
    unknown_tokens = (
        query_tokens.filter(F.length("token") >= min_length)
        .groupBy("token")
        .agg(count("*").alias("searches"))
        .join(vocab, "token", "left_anti")
    )
    unknown_tokens, max_unknown_length = _materialize_with_max_length(
        unknown_tokens, "token"
    )

    def edit_token(length: int, replacement: str) -> Column:
        """Replace ``length`` characters at ``place``. Input tokens never contain the wildcard."""
        return overlay("token", lit(replacement), col("place"), length)

    def explode_patterns(df: DataFrame, *patterns: Column) -> DataFrame:
        candidates = df.filter(
            F.length("token") <= min(max_vocab_length, max_unknown_length) + 1
        )
        positions = candidates.withColumn(
            "place", explode(sequence(lit(1), F.length("token") + 1))
        )
        return positions.withColumn("pattern", explode(array(*map(md5, patterns))))

    exact_pattern = when(col("place") > F.length("token"), col("token"))
    most_frequent = F.min(struct((-col("docs")).alias("rarity"), "token"))
    pattern_index = (
        explode_patterns(vocab, exact_pattern.otherwise(edit_token(1, "?")))
        .groupBy("pattern")
        .agg(most_frequent.alias("best"))
    )
    suggestions = (
        explode_patterns(
            unknown_tokens, edit_token(1, "?"), edit_token(0, "?"), edit_token(1, "")
        )
        .join(pattern_index.hint("merge"), "pattern")
        .groupBy("token")
        .agg(F.min("best").alias("best"))
    )
    return unknown_tokens.join(suggestions, "token", "left").select(
        "token",
        "searches",
        col("best.token").alias("suggestion"),
        (-col("best.rarity")).alias("suggestion_docs"),
    )
