"""Expand wildcard and fuzzy patterns to the indexed tokens they match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    least,
    like,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tillstream.operators.joins import LookupTable
from tillstream.operators.ranking import top_k

# Tokens are padded with a space at both ends and indexed by their anchors: all n-grams up to
# _ANCHOR_LENGTH, plus longer prefixes up to _PREFIX_LENGTH.
_ANCHOR_LENGTH = 3
_PREFIX_LENGTH = 12


def find_matching_tokens(patterns: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join patterns (kind, field, text, edits) to each matching ``token`` in their field.

    ``fit`` is the similarity: 1 for a wildcard, and decreasing with edit distance for a fuzzy term.
    Tokens with zero similarity are dropped, even if they are within the allowed edit distance.
    """
    similarity = when(col("kind") == "wildcard", _wildcard_similarity()).otherwise(
        _fuzzy_similarity()
    )
    candidates = find_candidate_tokens(patterns, vocabulary).withColumn(
        "fit", similarity
    )
    return candidates.filter(col("fit") > 0).distinct()


def find_candidate_tokens(patterns: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find candidate tokens for each pattern with an equi-join on anchor and length.

    A matching token contains all literal segments of a wildcard, or one of the n + 1 segments of a
    fuzzy term that allows n edits. Each alternative (``needle``) is looked up by its most selective
    anchor among tokens of a valid length. A pattern with no literal characters is matched on length
    alone.
    """
    join_keys = ["field", "anchor", "length"]
    padded = concat(lit(" "), "token", lit(" "))
    index = vocabulary.select(
        "field", "token", F.length("token").alias("length")
    ).withColumn("anchor", explode(_anchors(padded)))
    alternatives = patterns.select(
        "*", posexplode(_required_substrings()).alias("needle", "stretches")
    )
    anchors = array_distinct(flatten(transform("stretches", _anchors)))
    pattern_anchors = alternatives.withColumn("anchor", explode(anchors)).drop(
        "stretches"
    )

    length_counts = collect_list(struct("length", "count")).alias("lengths")
    anchor_counts = (
        index.groupBy(*join_keys).count().groupBy("field", "anchor").agg(length_counts)
    )
    min_len, max_len = _token_length_bounds()
    valid_lengths = F.filter(
        "lengths", lambda entry: entry["length"].between(min_len, max_len)
    )
    with_counts = (
        LookupTable.store(anchor_counts, "anchors")
        .join_to(pattern_anchors, ["field", "anchor"], "left")
        .withColumn("lengths", valid_lengths)
    )
    cost = aggregate("lengths.count", lit(0).cast("bigint"), lambda acc, n: acc + n)
    rarest = top_k(
        with_counts,
        [*patterns.columns, "needle"],
        [cost.asc_nulls_first(), "anchor"],
        1,
    )
    probes = rarest.select(
        *patterns.columns, "anchor", explode("lengths.length").alias("length")
    )
    candidates = LookupTable.store(probes.distinct(), "probes").join_to(
        index, join_keys
    )
    return candidates.select(*patterns.columns, "token")


def normalize_wildcard(text: Column) -> Column:
    """Canonicalize wildcard-only patterns so that those matching the same lengths are equal."""
    canonical = concat(replace(text, lit("*")), regexp_extract(text, r"\*", 0))
    return when(text.rlike(r"\A[*?]+\z"), canonical).otherwise(text)


def _required_substrings() -> Column:
    """Return lists of substrings; a matching token contains all those in at least one list."""
    literals = split(concat(lit(" "), "text", lit(" ")), r"[*?]+")
    num_segments = least(col("edits") + 1, F.length("text")).cast("bigint")

    def segment_offset(i: Column) -> Column:
        return floor(i * F.length("text") / num_segments).cast("int")

    def extract_segment(i: Column) -> Column:
        length = segment_offset(i + 1) - segment_offset(i)
        return array(substring("text", segment_offset(i) + 1, length))

    fuzzy_segments = transform(sequence(lit(0), num_segments - 1), extract_segment)
    return when(col("kind") == "wildcard", array(literals)).otherwise(fuzzy_segments)


def _token_length_bounds() -> tuple[Column, Column]:
    """Return the minimum and maximum length of a matching token."""
    text = col("text")
    length = F.length("text").cast("bigint")
    num_stars = length - F.length(replace(text, lit("*")))
    return length - num_stars - col("edits"), length + col("edits") + num_stars * 2**31


def _anchors(text: Column) -> Column:
    lengths = range(1, _ANCHOR_LENGTH + 1)
    ngrams = (regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1) for n in lengths)
    leading_text = when(text.startswith(" "), text).otherwise("")
    prefixes = (
        substring(leading_text, 1, n + 1) for n in range(_ANCHOR_LENGTH, _PREFIX_LENGTH)
    )
    return reduce(array_union, ngrams, array(lit(""), *prefixes))


def _wildcard_similarity() -> Column:
    like_pattern = translate(regexp_replace("text", r"[\\%_]", r"\\$0"), "*?", "%_")
    return when(like("token", like_pattern), 1.0)


def _fuzzy_similarity() -> Column:
    distance = call_function("levenshtein", col("text"), col("token"), col("edits"))
    max_len = greatest(F.length("text"), F.length("token"))
    return when(distance >= 0, 1 - distance / max_len)
