"""Core banned-term screening logic.

A term matches a record if it is a literal substring of the lower-cased raw payload, including field
names, IDs and prices. JSON escapes are not decoded. A null payload never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, size

from tillstream.catalog.listings import current_listings
from tillstream.functions.text import as_text
from tillstream.operators.substrings import TermSet
from tillstream.screening.lists import BannedLists


def _screened_text() -> Column:
    return lower(as_text("payload"))


def with_hits(records: DataFrame, terms: TermSet) -> DataFrame:
    """Add a ``hits`` column with the terms that match each record."""
    return terms.with_hits(records, _screened_text())


def with_verdict(records: DataFrame, terms: TermSet) -> DataFrame:
    """Add a ``blocked`` column that is true if any term matches the record."""
    return terms.with_any_hit(records, _screened_text(), "blocked")


def filter_allowed(records: DataFrame, terms: TermSet) -> DataFrame:
    """Return the records that match no term, unchanged."""
    return with_verdict(records, terms).filter(~col("blocked")).drop("blocked")


def filter_allowed_when_logged(
    records: DataFrame, banned_lists: BannedLists
) -> DataFrame:
    """Return records allowed by the list in effect at ``logged_at``, with its ``version_no``."""
    screened = banned_lists.in_force(
        with_hits(records, banned_lists.ever_banned), "logged_at"
    )
    return screened.filter(size("hits") == 0).drop("hits")


def screen_catalog(records: DataFrame, terms: TermSet) -> DataFrame:
    """Return each product's current listing with a ``blocked`` flag."""
    return current_listings(with_verdict(records, terms))


def get_products_on_sale(records: DataFrame, terms: TermSet) -> DataFrame:
    """Return current listings that pass screening, with no fallback to older allowed versions."""
    return screen_catalog(records, terms).filter(~col("blocked")).drop("blocked")
