"""Exact item co-occurrence counts and frequent itemsets for baskets of any size."""

import math
from collections.abc import Callable
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstream.operators.joins import LookupTable
from tillstream.operators.ranking import top_k
from tillstream.sources.storage import materialize, materialize_with_metrics

MAX_SMALL_BASKET_SIZE = 32
BASKETS_PER_LIST = 1_000
TILE_MEMBERS = 20_000
TILE_KNOWN_PAIRS = 250_000


class Baskets:
    """Distinct (``basket``, ``item``) string pairs, split once into small and large baskets.

    Each small basket is collected into an array, and its few item pairs are pre-aggregated before
    the shuffle. Large baskets are never exploded into all their pairs: their contribution to the
    co-occurrence matrix is computed in tiles of bounded size, which return only the requested
    counts.
    """

    def __init__(
        self,
        members: DataFrame,
        max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
        tile_members: int = TILE_MEMBERS,
    ):
        self.members = materialize(members, "baskets")
        basket_sizes = self.members.groupBy("basket").agg(count("*").alias("size"))
        is_large = col("size") > max_small_basket_size
        size = col("size").cast("double")
        large_size = when(is_large, size)
        totals = basket_sizes.agg(
            count("*"), F.sum(large_size), F.sum(large_size**2), F.sum(size**2)
        )
        self.count, large_members, large_pairs, total_pairs = (
            total or 0 for total in totals.first()
        )
        self._blocks = _compute_block_count(
            large_members, large_pairs, total_pairs - large_pairs, tile_members
        )

        small_basket_items = self.members
        if self._blocks:
            large_baskets = LookupTable.store(
                basket_sizes.where(is_large), "basket-sizes"
            )
            small_basket_items = large_baskets.join_to(
                self.members, ["basket"], "left_anti"
            )
            self._large = large_baskets.join_to(self.members, ["basket"], "left_semi")
        items = sort_array(collect_list("item")).alias("items")
        self._small = small_basket_items.groupBy("basket").agg(items)

    @cached_property
    def item_counts(self) -> LookupTable:
        """Lookup table of the number of ``baskets`` containing each ``item``."""
        counts = self.members.groupBy("item").agg(count("*").alias("baskets"))
        return LookupTable.store(counts, "item-counts")

    def with_basket_counts(self, pairs: DataFrame) -> DataFrame:
        """Add the basket count of each side of a pair as ``item_baskets`` and ``partner_baskets``."""
        pairs = materialize(pairs, "pairs")
        for side in ("item", "partner"):
            pairs = self.item_counts.renamed(side, f"{side}_baskets").join_to(
                pairs, [side]
            )
        return pairs

    def partners(self, min_support: int, k: int) -> DataFrame:
        """Return each item's top ``k`` co-occurring items as (item, partner, together, rank)."""
        pairs = self._pair_counts(min_support, k)
        return top_k(pairs, ["item"], [desc("together"), "partner"], k)

    def frequent_sets(self, min_support: int, max_size: int) -> DataFrame:
        """Find all itemsets of size 2 to ``max_size`` in at least ``min_support`` baskets.

        Returns the sorted ``items`` of each itemset and its support count as ``baskets``.

        Each larger candidate is generated once, from two frequent itemsets that differ only in their
        last item. Their basket lists are intersected only if all its subsets are frequent. Items are
        ordered by ascending frequency, so a very common item is always appended last and never
        forms a prefix shared by many itemsets.
        """
        pairs = materialize(
            self._rare_to_common(self._pair_counts(min_support)), "item-pairs"
        )
        items = array("item", "partner").alias("items")
        itemsets_by_size = [
            pairs.select(items, "last", col("together").alias("baskets"))
        ]
        basket_lists = self._pair_lists(pairs)
        for size in range(3, max_size + 1):
            basket_lists = _intersect_basket_lists(
                _generate_candidates(itemsets_by_size[-1], size),
                basket_lists,
                min_support,
            )
            basket_lists, metrics = materialize_with_metrics(
                basket_lists, "basket-lists", rows=count("*")
            )
            if not metrics["rows"]:
                break
            counts = basket_lists.groupBy("items", "last").agg(
                F.sum(F.size("holders")).alias("baskets")
            )
            itemsets_by_size.append(
                materialize(counts.where(col("baskets") >= min_support), "item-sets")
            )
        sorted_items = sort_array("items").alias("items")
        return reduce(DataFrame.union, itemsets_by_size).select(sorted_items, "baskets")

    def _small_pairs(self) -> DataFrame:
        """Explode small baskets into (basket, item, partner) rows with item < partner."""
        remaining_items = F.slice("items", col("index") + 2, F.size("items"))
        exploded = self._small.select("*", posexplode("items").alias("index", "item"))
        return exploded.select(
            "basket", "item", explode(remaining_items).alias("partner")
        )

    def _pair_counts(self, min_support: int, k: int | None = None) -> DataFrame:
        """Return (item, partner, together) co-occurrence counts in both directions.

        If ``k`` is given, the result may be pruned but includes each item's top ``k`` partners.
        """
        counts = (
            self._small_pairs()
            .groupBy("item", "partner")
            .agg(count("*").alias("together"))
        )
        small_counts = _symmetrize_pairs(counts)
        frequent_pairs = small_counts.where(col("together") >= min_support)
        if not self._blocks:
            return frequent_pairs
        # Tile counts already include small baskets, so they supersede the small-basket counts.
        combined = frequent_pairs.unionByName(
            self._tile_counts(small_counts, min_support, k)
        )
        return combined.groupBy("item", "partner").agg(
            F.max("together").alias("together")
        )

    def _tile_counts(
        self, small_counts: DataFrame, min_support: int, k: int | None
    ) -> DataFrame:
        def hash_to_block(column: str) -> Column:
            return pmod(xxhash64(column), lit(self._blocks))

        with_counts = self.item_counts.join_to(self._large, ["item"])
        members = materialize(
            with_counts.where(col("baskets") >= min_support), "large-baskets"
        )
        basket_blocks = members.groupBy("basket").agg(
            collect_set(hash_to_block("item")).alias("blocks")
        )
        is_row = col("is_row")
        item_block = hash_to_block("item")
        other_block = col("other")
        tiles = (
            LookupTable.store(basket_blocks, "basket-blocks")
            .join_to(members, ["basket"])
            .select("basket", "item", explode("blocks").alias("other"))
            .withColumn("is_row", explode(lit([True, False])))
            .withColumn("row_block", when(is_row, item_block).otherwise(other_block))
            .withColumn("column_block", when(is_row, other_block).otherwise(item_block))
        )
        items = members.select("item").distinct()
        tiled_small_counts = (
            small_counts.join(items, "item", "left_semi")
            .join(items.toDF("partner"), "partner", "left_semi")
            .withColumns(
                {
                    "row_block": hash_to_block("item"),
                    "column_block": hash_to_block("partner"),
                }
            )
        )
        tile_key = ["row_block", "column_block"]
        cogrouped = tiles.groupBy(*tile_key).cogroup(
            tiled_small_counts.groupBy(*tile_key)
        )
        return cogrouped.applyInPandas(
            _make_tile_counter(min_support, k),
            "item string, partner string, together bigint",
        )

    def _rare_to_common(self, pairs: DataFrame) -> DataFrame:
        """Keep each pair with its rarer item first; ``last`` is the partner's frequency sort key."""
        with_counts = self.with_basket_counts(pairs)
        item_key = struct(
            col("item_baskets").alias("baskets"), col("item").alias("partner")
        )
        partner_key = struct(col("partner_baskets").alias("baskets"), "partner")
        return (
            with_counts.where(item_key < partner_key)
            .withColumn("last", partner_key)
            .drop("partner_baskets")
        )

    def _pair_lists(self, pairs: DataFrame) -> DataFrame:
        """Collect each frequent pair's basket ids (``holders``) into ``chunks`` of bounded length.

        Chunking depends only on the first item, so pairs that share it are chunked identically.
        """
        occurrences = _symmetrize_pairs(self._small_pairs()).join(
            pairs, ["item", "partner"]
        )
        if self._blocks:
            partners = self._large.select("basket", col("item").alias("partner"))
            candidates = self._large.join(pairs, "item")
            occurrences = occurrences.unionByName(
                candidates.join(partners, ["basket", "partner"], "left_semi")
            )
        chunk_count = ceil(col("item_baskets") / BASKETS_PER_LIST)
        grouped = occurrences.groupBy(
            array("item", "partner").alias("items"),
            chunk_count.alias("chunks"),
            pmod(xxhash64("basket"), chunk_count).alias("chunk"),
        )
        return materialize(
            grouped.agg(collect_list("basket").alias("holders")), "basket-lists"
        )


def _compute_block_count(
    large_members: float, large_pairs: float, small_pairs: float, tile_members: int
) -> int:
    """Compute the number of item blocks needed to bound the input to each tile (pair of blocks)."""
    # A tile receives two blocks of a very large basket, but only its share of a smaller one's pairs.
    blocks_for_members = min(
        large_members / tile_members, math.sqrt(large_pairs / tile_members)
    )
    # It also receives the small-basket pair counts for its items.
    precounted_pairs = min(max(small_pairs, 0), large_members**2)
    return math.ceil(
        max(blocks_for_members, math.sqrt(precounted_pairs / TILE_KNOWN_PAIRS))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = struct(col("partner").alias("item"), col("item").alias("partner"))
    other_columns = [name for name in pairs.columns if name not in ("item", "partner")]
    return pairs.select(
        inline(array(struct("item", "partner"), swapped)), *other_columns
    )


def _generate_candidates(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidate itemsets (``items``, ``last``) of this size whose subsets are all frequent."""
    prefix = F.slice("items", 1, size - 2).alias("prefix")
    extensions = LookupTable.store(
        frequent_itemsets.select(prefix, col("last").alias("next")), "siblings"
    )
    extended_items = array_append("items", col("next.partner")).alias("items")
    # The prefix join can fan out heavily from few itemsets, so repartition across all tasks first.
    num_partitions = frequent_itemsets.sparkSession.sparkContext.defaultParallelism
    repartitioned = frequent_itemsets.repartition(num_partitions, "items").select(
        "*", prefix
    )
    candidates = (
        extensions.join_to(repartitioned, ["prefix"])
        .where(col("last") < col("next"))
        .select(extended_items, col("next").alias("last"))
    )
    subsets = LookupTable(
        frequent_itemsets.select(col("items").alias("subset")), extensions.size
    )
    for index in range(size - 2):
        with_subset = candidates.withColumn("subset", _drop_item_at(index, size))
        candidates = subsets.join_to(with_subset, ["subset"], "left_semi").drop(
            "subset"
        )
    return candidates


def _intersect_basket_lists(
    candidates: DataFrame, basket_lists: DataFrame, min_support: int
) -> DataFrame:
    """Intersect the basket lists of each candidate's two parent itemsets.

    Drops empty chunks, and single-chunk lists with fewer than ``min_support`` baskets.
    """
    size = F.size("items")
    parents = {
        "one": F.slice("items", 1, size - 1),
        "other": array_append(F.slice("items", 1, size - 2), col("last.partner")),
    }
    left_lists = basket_lists.select(
        col("items").alias("one"), "chunks", "chunk", "holders"
    )
    right_lists = basket_lists.select(
        col("items").alias("other"), "chunk", col("holders").alias("others")
    )
    return (
        candidates.withColumns(parents)
        .join(left_lists, "one")
        .join(right_lists, ["other", "chunk"])
        .withColumn("holders", array_intersect("holders", "others"))
        .where(F.size("holders") >= when(col("chunks") == 1, min_support).otherwise(1))
        .select("items", "last", "chunks", "chunk", "holders")
    )


def _drop_item_at(index: int, size: int) -> Column:
    return array(*(col("items")[i] for i in range(size) if i != index))


def _make_tile_counter(min_support: int, k: int | None) -> Callable[..., pd.DataFrame]:
    def count_tile(members: pd.DataFrame, small_pairs: pd.DataFrame) -> pd.DataFrame:
        rows = members[members["is_row"]]
        columns = members[~members["is_row"]]
        codes, partners = pd.factorize(columns["item"], sort=True)
        codes_by_basket = {
            basket: codes[indices]
            for basket, indices in columns.groupby("basket").indices.items()
        }
        small_pairs = small_pairs[small_pairs["partner"].isin(partners)]
        small_indices = small_pairs.groupby("item").indices
        small_codes = partners.get_indexer(small_pairs["partner"])
        small_counts = small_pairs["together"].to_numpy()
        baskets = rows["basket"].to_numpy()
        partner_names = partners.to_numpy()

        results = []
        for item, indices in rows.groupby("item").indices.items():
            partner_codes = np.concatenate(
                [codes_by_basket[basket] for basket in baskets[indices]]
            )
            pair_counts = np.bincount(partner_codes, minlength=len(partners))
            if item in small_indices:
                pair_counts[small_codes[small_indices[item]]] += small_counts[
                    small_indices[item]
                ]
            if item in partners:
                pair_counts[partners.get_loc(item)] = 0
            frequent_codes = np.flatnonzero(pair_counts >= min_support)
            top_codes = frequent_codes[
                np.argsort(-pair_counts[frequent_codes], kind="stable")[:k]
            ]
            results.extend(
                (item, *pair)
                for pair in zip(partner_names[top_codes], pair_counts[top_codes])
            )
        return pd.DataFrame(results, columns=["item", "partner", "together"])

    return count_tile
