"""Mix data sources according to target weights, using only DataFrame functions.

Each source gets a word budget, and its documents are sorted in a deterministic pseudorandom order.
The budget is allocated to full epochs first, and the remainder to a prefix of that order,
truncated at the exact word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillstream.llm.tasks import compute_shard_count, stores_result
from tillstream.operators.ranking import global_rank
from tillstream.sources.storage import materialize, materialize_with_metrics

# Patterns for a word and its optional leading whitespace.
_WORD_PATTERN = r"[^\x20\x09-\x0D]++"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*+"

_MIN_RANGE_BITS = 8


def word_count(column_name: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(col(column_name).cast("string"), lit(_WORD_PATTERN))
    return coalesce(num_words, lit(0)).cast("bigint")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = materialize(
        documents.select(col("source").cast("string")).distinct(), "sources"
    )
    ranked_sources = global_rank(sources, [asc_nulls_last("source")])
    weight = lit(list(weight_cycle))[
        ((col("rank") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


@stores_result
def allocate_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    range_rows: int = 100_000,
) -> DataFrame:
    """Compute how many words each document contributes to the mix, including repeats.

    The total budget, ``total_share`` times the sum of all sizes, is split across sources by
    ``weights``. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed by weight. Returns the input row as the struct ``document``, with ``size``,
    ``source_size``, ``target`` and ``taken``. For each source, ``taken`` sums to the target rounded
    to a whole word.

    Each source is split by random key into ranges of at most roughly ``range_rows`` rows, so the
    sort and cumulative sum for a large source run across many tasks. A null source is treated as a
    regular source, and sources without a positive weight contribute nothing. Null sizes count as 0.
    Rows are allocated individually, even if ``doc_id`` is null or duplicated. Input columns cannot
    collide with output columns, and empty input returns no rows.
    """
    sized_docs = documents.select(
        struct("*").alias("document"),
        _null_safe_source_key(),
        coalesce(size.cast("bigint"), lit(0)).alias("size"),
    ).withColumn("key", xxhash64(lit(seed), "document.doc_id", "size"))
    sized_docs, metrics = materialize_with_metrics(
        sized_docs, "sized", rows=count("*"), words=F.sum("size")
    )
    range_bits = max(
        _MIN_RANGE_BITS, compute_shard_count(metrics["rows"], range_rows).bit_length()
    )
    sized_docs = sized_docs.withColumn("range", shiftright("key", 64 - range_bits))

    ranges = sized_docs.groupBy("source", "range").agg(F.sum("size").alias("size"))
    ranges = materialize(ranges, "ranges")
    targets = _compute_source_targets(
        ranges, weights, total_share * (metrics["words"] or 0), max_epochs
    )
    ranges = ranges.select(
        "source", "range", _cumulative_size_before(["source"], ["range"]).alias("start")
    )
    docs_with_targets = sized_docs.join(
        ranges.join(targets, "source").hint("merge"), ["source", "range"]
    )

    word_offset = col("start") + _cumulative_size_before(
        ["source", "range"], ["key", "document.doc_id"]
    )
    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - word_offset, lit(0))
    )
    allocated_words = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
    )
    return docs_with_targets.select(
        "document", "size", "source_size", "target", allocated_words.alias("taken")
    )


def build_mixed_documents(allocation: DataFrame) -> DataFrame:
    """Expand an allocation sized by ``word_count`` into one row per sampled document copy.

    If a source's budget ends mid-document, the last copy is truncated at that word. Documents with
    no words are never included. The output has the same columns as the original documents.
    """
    last_copy_index = call_function("div", col("taken") - 1, col("size"))
    copies = allocation.filter(col("taken") > 0).withColumn(
        "copy", explode(sequence(lit(0), last_copy_index))
    )
    remaining_words = col("taken") - col("copy") * col("size")
    prefix_pattern = concat(
        lit(f"^(?:{_WHITESPACE_PATTERN}{_WORD_PATTERN}){{"),
        remaining_words.cast("string"),
        lit("}+"),
    )
    truncated_doc = col("document").withField(
        "text", regexp_substr("document.text", prefix_pattern)
    )
    output_doc = when(remaining_words < col("size"), truncated_doc).otherwise(
        col("document")
    )
    return copies.select(output_doc.alias("document")).select("document.*")


def _null_safe_source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    prefixed_source = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed_source, lit("")).alias("source")


def _cumulative_size_before(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _compute_source_targets(
    ranges: DataFrame, weights: DataFrame, total_budget: float, max_epochs: float
) -> DataFrame:
    """Split the budget by weight, redistributing the excess from capped sources (water-filling)."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    weights = weights.filter(weight > 0).select(
        _null_safe_source_key(), weight.cast("double")
    )
    sources = materialize(
        ranges.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy("source").agg(F.max("weight").alias("weight")),
            "source",
            "left",
        )
        .fillna(0.0, "weight"),
        "targets",
    )
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (total_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, words_per_weight * weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight
