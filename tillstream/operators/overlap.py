"""Set overlap joins for token sets that have at least two tokens in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.operators.joins import LookupTable, BloomFilter
from tillstream.sources.tables import create_single_row_df

MAX_SHORT_SET_SIZE = 12

_SET_COLUMNS = ("tokens", "weights", "spare")


def overlaps(
    left: DataFrame,
    right: DataFrame,
    short_set: int = MAX_SHORT_SET_SIZE,
    whole: bool = False,
) -> DataFrame:
    """Join rows whose ``tokens`` arrays (distinct, ascending) share at least two elements.

    The other columns of each side must uniquely identify its rows and be non-null. They are
    returned with ``shared``, the number of common tokens, and ``weight``, the sum of those tokens'
    entries in the right side's optional ``weights`` array. Both sides are read several times, so
    materialize expensive inputs.

    The left side may list skippable tokens in ``spare``, which should include its most frequent
    token; pairs that share only skippable tokens may be omitted. With ``whole``, only pairs that
    share all left tokens are returned.
    """
    if "weights" not in right.columns:
        right = right.withColumn("weights", array_repeat(lit(0.0), size("tokens")))
    left_id_cols, right_id_cols = (
        df.drop(*_SET_COLUMNS).columns for df in (left, right)
    )
    pairs = (
        generate_candidate_pairs(left, right, short_set, whole)
        .distinct()
        .join(
            left.select(*left_id_cols, col("tokens").alias("asked")).hint("merge"),
            left_id_cols,
        )
        .join(right.hint("merge"), right_id_cols)
        .withColumn("common", explode(array(array_intersect("asked", "tokens"))))
        .filter(size("common") >= (size("asked") if whole else 2))
    )

    def add_weight(acc: Column, token: Column) -> Column:
        return acc + element_at("weights", array_position("tokens", token).cast("int"))

    weight = aggregate("common", lit(0.0), add_weight).alias("weight")
    return pairs.select(
        *left_id_cols, *right_id_cols, size("common").alias("shared"), weight
    )


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    short_set: int = MAX_SHORT_SET_SIZE,
    whole: bool = False,
) -> DataFrame:
    """Return the IDs of candidate pairs for ``overlaps``, one row per matching join key.

    A join on single tokens would produce every pair that shares just one frequent token. Instead,
    two short sets are joined on their two-token combinations (Deng, Tao and Li, 2018). A long set
    has too many combinations, so it is joined on single tokens, skipping the left set's most
    frequent token: a match must share another one anyway.
    """
    left, right = (df.filter(size("tokens") >= 2) for df in (left, right))
    left_id_cols, right_id_cols = (
        df.drop(*_SET_COLUMNS).columns for df in (left, right)
    )
    is_long = size("tokens") > short_set
    token_pairs = when(is_long, array()).otherwise(_token_pair_combinations())

    # Tokens contain no spaces, so a sentinel in the second position cannot collide with a token.
    def build_single_token_keys(
        tokens: Column, right_size_class: Column | str
    ) -> Column:
        return transform(tokens, lambda token: array(token, lit(right_size_class)))

    probe_tokens = array_except("tokens", "spare")
    left_keys = concat(
        build_single_token_keys(probe_tokens, " long"),
        build_single_token_keys(
            when(is_long, probe_tokens).otherwise(array()), " short"
        ),
        F.filter(token_pairs, lambda pair: size(array_except(pair, "spare")) > 0),
    )
    size_class = when(is_long, " long").otherwise(" short")
    right_keys = concat(build_single_token_keys(col("tokens"), size_class), token_pairs)

    def explode_hashed_keys(
        df: DataFrame, id_cols: list[str], join_keys: Column
    ) -> DataFrame:
        keyed_df = df.select(*id_cols, explode(join_keys).alias("key"))
        return keyed_df.withColumn("key", xxhash64("key"))

    if "spare" not in left.columns:
        left = _with_skippable_tokens(left, right, whole)
    left_keyed = explode_hashed_keys(left, left_id_cols, left_keys)
    right_keyed = explode_hashed_keys(right, right_id_cols, right_keys)
    return (
        LookupTable.store(left_keyed, "probes")
        .join_to(right_keyed, ["key"])
        .drop("key")
    )


def explode_token_pairs(
    token_sets: DataFrame, short_set: int = MAX_SHORT_SET_SIZE
) -> DataFrame:
    """Explode each short set's sorted ``tokens`` into one row per ``first``/``second`` pair."""
    short_sets_df = token_sets.filter(size("tokens").between(2, short_set))
    exploded_df = short_sets_df.select(
        "*", posexplode("tokens").alias("_place", "first")
    )
    following_tokens = F.slice("tokens", col("_place") + 2, short_set)
    return exploded_df.withColumn("second", explode(following_tokens)).drop("_place")


def prefilter_overlap_candidates(
    left: DataFrame, right: DataFrame, short_set: int = MAX_SHORT_SET_SIZE
) -> DataFrame:
    """Return all right IDs that ``overlaps`` could match, with false positives and duplicates.

    The right side is read once and not shuffled: its pairs from ``explode_token_pairs`` are checked
    against a Bloom filter of the left side's pairs. A long left set matches every pair that starts
    with one of its tokens. Right sets that are long or null (unknown) always pass, using a sentinel
    stored in the filter.
    """
    is_long_or_null = col("tokens").isNull() | (size("tokens") > short_set)
    pair_key = concat_ws(" ", "first", "second")
    sentinel = lit(" long")
    single_tokens = left.filter(is_long_or_null).select(explode("tokens"))
    single_tokens = single_tokens.union(
        create_single_row_df(left.sparkSession, sentinel)
    )
    bloom_filter = BloomFilter(
        explode_token_pairs(left, short_set)
        .select(pair_key)
        .union(single_tokens)
        .toDF("key")
    )
    probe_tokens = when(is_long_or_null, array(sentinel, sentinel)).otherwise(
        col("tokens")
    )
    right_pairs = explode_token_pairs(
        right.withColumn("tokens", probe_tokens), short_set
    )
    right_pairs = right_pairs.withColumn("_key", explode(array(pair_key, "first")))
    return bloom_filter.keep(right_pairs, col("_key")).select(
        *right.drop(*_SET_COLUMNS).columns
    )


def _with_skippable_tokens(left: DataFrame, right: DataFrame, whole: bool) -> DataFrame:
    """Add ``spare``: each left set's most frequent token, or with ``whole`` all but the rarest."""
    token_counts = (
        right.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    left_tokens = left.withColumn("token", explode("tokens")).drop("tokens")
    tokens_with_counts = LookupTable.store(token_counts, "token-counts").join_to(
        left_tokens, ["token"], "left"
    )
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")), asc=False)[
        "token"
    ]
    skippable_tokens = F.slice(
        tokens_by_frequency, 1, size(tokens_by_frequency) - 1 if whole else 1
    )
    return tokens_with_counts.groupBy(*left.drop("tokens").columns).agg(
        sort_array(tokens_by_frequency).alias("tokens"), skippable_tokens.alias("spare")
    )


def _token_pair_combinations() -> Column:
    def pair_with_preceding(second: Column, index: Column) -> Column:
        return transform(
            F.slice("tokens", 1, index), lambda first: array(first, second)
        )

    return flatten(transform("tokens", pair_with_preceding))
