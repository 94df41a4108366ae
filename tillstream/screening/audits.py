"""Audit reports that explain and validate screening decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lag,
    length,
    lit,
    lower,
    max_by,
    size,
    struct,
    when,
)

from tillstream.catalog.listings import listings, parse_products
from tillstream.functions.text import squeezed
from tillstream.functions.times import DAY
from tillstream.operators.joins import LookupTable
from tillstream.operators.substrings import TermSet
from tillstream.operators.timeline import Timeline
from tillstream.orders.sales import (
    aggregate_sales_per_second,
    summed_measures,
    compute_units_sold,
    with_listing_at_sale,
)
from tillstream.screening.lists import VERSION_ORDER, BannedLists
from tillstream.screening.screen import with_hits
from tillstream.sources.storage import materialize
from tillstream.sources.tables import LOG_ORDER, RECORD_ID

# Shorter terms would cause false positives once whitespace between words is removed.
MIN_NORMALIZED_LENGTH = 5


def _has_matches(hits_col: str) -> Column:
    return size(hits_col) > 0


def get_block_reasons(records: DataFrame, terms: TermSet) -> DataFrame:
    """Return one row per blocked record, with all matching ``terms``."""
    blocked = parse_products(with_hits(records, terms).filter(_has_matches("hits")))
    return blocked.select(
        *RECORD_ID, "product_id", "name", col("hits").alias("terms")
    ).distinct()


def find_changed_verdicts(records: DataFrame, banned_lists: BannedLists) -> DataFrame:
    """Find records to withdraw or release because their verdict changes under the latest list."""
    candidates = with_hits(records, banned_lists.ever_banned).filter(
        _has_matches("hits")
    )
    screened = banned_lists.in_force(
        banned_lists.still_banned(candidates, "hits_now"), "logged_at"
    )
    changed = parse_products(
        screened.filter(_has_matches("hits") != _has_matches("hits_now"))
    )
    return changed.select(
        *RECORD_ID,
        "product_id",
        when(_has_matches("hits_now"), "withdraw")
        .otherwise("release")
        .alias("verdict"),
        array_min(concat("hits", "hits_now")).alias("term"),
        col("version_no").alias("old_version_no"),
    ).distinct()


def compute_ban_periods(records: DataFrame, banned_lists: BannedLists) -> DataFrame:
    """Compute each term's contiguous ban periods and count the records it blocked in each."""
    newest_first = Timeline.by_time([], VERSION_ORDER, DAY).reversed()
    versions = newest_first.previous(
        banned_lists.loadable, successor=struct(*VERSION_ORDER)
    )

    # Each term has one row per version, so the version count bounds the window partition size.
    term_window = Window.partitionBy("term").orderBy(*VERSION_ORDER)
    is_consecutive = (
        lag("successor.version_no").over(term_window).eqNullSafe(col("version_no"))
    )
    term_versions = (
        versions.select(*VERSION_ORDER, "successor", explode("terms").alias("term"))
        .withColumn("opens", when(~is_consecutive, struct(*VERSION_ORDER)))
        .withColumn("added", F.max("opens").over(term_window))
    )

    candidates = with_hits(records, banned_lists.ever_banned).filter(
        _has_matches("hits")
    )
    block_counts = (
        banned_lists.in_force(
            candidates.select(*LOG_ORDER, "hits").distinct(), "logged_at"
        )
        .select(
            "version_no",
            (size("hits") == 1).alias("alone"),
            explode("hits").alias("term"),
        )
        .groupBy("term", "version_no")
        .agg(count("*").alias("blocked"), count_if("alone").alias("blocked_alone"))
    )
    return (
        term_versions.join(block_counts, ["term", "version_no"], "left")
        .fillna(0, ["blocked", "blocked_alone"])
        .groupBy(
            "term",
            col("added.version_no").alias("added_version_no"),
            col("added.saved_at").alias("added_at"),
        )
        .agg(
            max_by("successor.saved_at", struct(*VERSION_ORDER)).alias("removed_at"),
            F.sum("blocked").alias("blocked"),
            F.sum("blocked_alone").alias("blocked_alone"),
        )
    )


def find_field_discrepancies(records: DataFrame, terms: TermSet) -> DataFrame:
    """Find records where screening the raw payload and the parsed name and description disagree.

    'other_field': blocked by a match outside these two fields. 'escaped': a term was missed because
    of JSON escapes. 'spelt_apart': a term was missed because other characters separate its letters.
    """
    spellings = terms.terms.select(
        squeezed("term").alias("match"), col("term").alias("spelling")
    )
    spellings = spellings.filter(length("match") >= MIN_NORMALIZED_LENGTH)
    normalized_terms = TermSet(spellings.select(col("match").alias("term")))

    # Terms never contain newlines, so a newline separator prevents matches from spanning fields.
    fields = [lower("name"), lower("description")]
    products = with_hits(parse_products(records).filter("readable"), terms)
    products = terms.with_hits(products, concat_ws("\n", *fields), "decoded")
    products = normalized_terms.with_hits(
        products, concat_ws("\n", *map(squeezed, fields)), "squeezed"
    )

    def build_finding(label: str, hits_col: str) -> Column:
        return struct(lit(label).alias("finding"), col(hits_col).alias("matches"))

    has_raw_match = _has_matches("hits")
    has_decoded_match = _has_matches("decoded")
    finding = (
        when(has_raw_match & ~has_decoded_match, build_finding("other_field", "hits"))
        .when(has_decoded_match & ~has_raw_match, build_finding("escaped", "decoded"))
        .when(
            ~has_raw_match & ~has_decoded_match,
            build_finding("spelt_apart", "squeezed"),
        )
    )
    term = when(col("finding") == "spelt_apart", col("spelling")).otherwise(
        col("match")
    )
    return (
        products.select(*RECORD_ID, "product_id", finding.alias("found"))
        .select("*", "found.finding", explode("found.matches").alias("match"))
        .join(spellings, "match", "left")
        .groupBy(*RECORD_ID, "product_id", "finding")
        .agg(F.min(term).alias("term"))
    )


def compute_banned_sales(
    orders: DataFrame, product_records: DataFrame, banned_lists: BannedLists
) -> DataFrame:
    """Aggregate each product's orders placed while its listing matched the list then in effect."""
    versions = listings(with_hits(product_records, banned_lists.ever_banned))
    versions = materialize(
        versions.select("product_id", "hits", *LOG_ORDER), "listing-hits"
    )
    candidate_ids = (
        versions.filter(_has_matches("hits")).select("product_id").distinct()
    )
    candidate_lookup = LookupTable.store(candidate_ids, "suspects")
    sales = aggregate_sales_per_second(
        candidate_lookup.join_to(orders, ["product_id"], "left_semi")
    )
    versions = candidate_lookup.join_to(versions, ["product_id"], "left_semi")
    candidate_sales = with_listing_at_sale(sales, versions, "hits").filter(
        _has_matches("hits")
    )
    return (
        banned_lists.in_force(candidate_sales, "ordered_at")
        .filter(_has_matches("hits"))
        .groupBy("product_id")
        .agg(
            *summed_measures(),
            F.min("ordered_at").alias("first_at"),
            F.max("ordered_at").alias("last_at"),
        )
    )


def compute_term_impact(
    candidate_terms: TermSet, on_sale: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count the products on sale that each candidate term would block, and their units sold."""
    affected = with_hits(
        on_sale.select("product_id", "payload"), candidate_terms
    ).filter(_has_matches("hits"))
    impact = (
        affected.join(compute_units_sold(orders), "product_id", "left")
        .select(
            "units", (size("hits") == 1).alias("sole"), explode("hits").alias("term")
        )
        .groupBy("term")
        .agg(
            count("*").alias("products"),
            count_if("sole").alias("sole_products"),
            F.sum("units").alias("units"),
        )
    )
    return candidate_terms.terms.join(impact, "term", "left").fillna(0)
