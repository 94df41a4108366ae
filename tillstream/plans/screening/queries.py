"""Queries for product screening, banned-term lists and audits of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.text import as_text
from tillstream.operators.substrings import TermSet
from tillstream.orders.records import complete_orders
from tillstream.plans.workspace import TRAINING_END, Workspace
from tillstream.screening import audits
from tillstream.screening.lists import parse_term_lines
from tillstream.screening.review import predict_review_risks
from tillstream.screening.screen import (
    filter_allowed,
    get_products_on_sale,
    screen_catalog,
)
from tillstream.sources.storage import write_table
from tillstream.sources.tables import RECORD_ID
from tillstream.sources.topics import PRODUCTS, decode_key_and_value, number_header
from tillstream.streaming.runner import await_queries
from tillstream.streaming.screening import start_reloading_screening


def _load_candidate_terms(workspace: Workspace) -> TermSet:
    return TermSet(parse_term_lines(workspace.table("candidate_terms"), "line_text"))


def banned_terms_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active banned terms after each saved version of the term file."""
    banned_lists = Workspace(spark, data_dir).banned
    banned_lists.report_unloadable()
    return banned_lists.held_words()


def product_screen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the raw stream against the latest banned-term list and return the products topic."""
    workspace = Workspace(spark, data_dir)
    return (
        workspace.screen(workspace.stream("product_log"))
        .read()
        .select(*RECORD_ID, *decode_key_and_value())
    )


def product_screen_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each record against the list in effect at its log time; return the products topic."""
    workspace = Workspace(spark, data_dir)
    raw_stream = workspace.stream("product_log")
    products_topic = workspace.topics.topic(PRODUCTS)
    await_queries(
        start_reloading_screening(
            raw_stream,
            products_topic,
            lambda: workspace.table("banned_lists"),
            workspace.settings,
        )
    )
    value = as_text("payload").alias("value")
    return products_topic.read().select(*RECORD_ID, value, number_header("version_no"))


def screen_large_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product records that would pass screening with the large candidate term list."""
    workspace = Workspace(spark, data_dir)
    records = workspace.table("product_log").select(*RECORD_ID, "payload").distinct()
    return filter_allowed(records, _load_candidate_terms(workspace)).select(
        *RECORD_ID, as_text("payload").alias("value")
    )


def screen_block_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review table of blocked records and their matched terms."""
    workspace = Workspace(spark, data_dir)
    reasons = audits.get_block_reasons(
        workspace.table("product_log"), workspace.banned.newest
    )
    return write_table(reasons, workspace.folder / "review")


def screen_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published records to withdraw and blocked records to release under the latest list."""
    workspace = Workspace(spark, data_dir)
    return audits.find_changed_verdicts(
        workspace.table("product_log"), workspace.banned
    )


def screen_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find banned terms missed by raw payload screening, and blocks caused by other fields."""
    workspace = Workspace(spark, data_dir)
    return audits.find_field_discrepancies(
        workspace.table("product_log"), workspace.banned.newest
    )


def banned_term_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's ban periods and the number of records it blocked in each."""
    workspace = Workspace(spark, data_dir)
    return audits.compute_ban_periods(workspace.table("product_log"), workspace.banned)


def banned_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of products banned at order time; orders themselves are never screened."""
    workspace = Workspace(spark, data_dir)
    orders = complete_orders(
        workspace.table("order_log"), "product_id", "quantity", "ordered_at"
    )
    return audits.compute_banned_sales(
        orders, workspace.table("product_log"), workspace.banned
    )


def candidate_term_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products on sale that each candidate term would block, and their units sold."""
    workspace = Workspace(spark, data_dir)
    products_on_sale = get_products_on_sale(
        workspace.table("product_log"), workspace.banned.newest
    )
    orders = complete_orders(workspace.table("order_log"), "product_id", "quantity")
    return audits.compute_term_impact(
        _load_candidate_terms(workspace), products_on_sale, orders
    )


def screen_review_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new listing's similarity to banned products, ignoring the banned terms."""
    workspace = Workspace(spark, data_dir)
    terms = workspace.banned.newest
    return predict_review_risks(
        screen_catalog(workspace.table("product_log"), terms), terms, TRAINING_END
    )
