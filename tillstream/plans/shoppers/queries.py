"""Queries for client commands, sessions, baskets and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.workspace import TRAINING_END, Workspace
from tillstream.screening.screen import get_products_on_sale
from tillstream.shoppers import baskets
from tillstream.shoppers.calls import build_order_messages, build_request_messages
from tillstream.shoppers.identity import resolve_identity_groups
from tillstream.shoppers.recommendations import (
    parse_response_messages,
    recommend,
    build_response_messages,
)
from tillstream.shoppers.requests import estimate_active_users, parse_requests
from tillstream.shoppers.tastes import recommend_by_item_similarity
from tillstream.sources.tables import read_table
from tillstream.sources.topics import (
    ORDERS,
    RECOMMENDATION_RESPONSES,
    RECOMMENDATIONS,
    decode_key_and_value,
    number_header,
)
from tillstream.streaming.runner import await_queries
from tillstream.streaming.shoppers import (
    RequestThrottle,
    SearchAttribution,
    ShoppingSessions,
)


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.get_logged_in_purchases(read_table(spark, data_dir, "client_calls"))


def _submit(workspace: Workspace, topic_name: str, messages: DataFrame) -> DataFrame:
    topic = workspace.topics.topic(topic_name)
    topic.publish(messages)
    return topic.read().select(
        number_header("call_id"), "topic", *decode_key_and_value()
    )


def order_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all order commands to the orders topic and return its contents."""
    workspace = Workspace(spark, data_dir)
    return _submit(
        workspace, ORDERS, build_order_messages(workspace.table("client_calls"))
    )


def recommend_request_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all recommend commands to the recommendations topic and return its contents."""
    workspace = Workspace(spark, data_dir)
    return _submit(
        workspace,
        RECOMMENDATIONS,
        build_request_messages(workspace.table("client_calls")),
    )


def client_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize client calls by terminal and summarize the activity in each session."""
    workspace = Workspace(spark, data_dir)
    sessions = ShoppingSessions(workspace.folder / "sessions")
    await_queries(sessions.start(workspace.stream("client_calls"), workspace.settings))
    return sessions.read()


def search_order_attribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its terminal's latest search in the preceding 30 minutes."""
    workspace = Workspace(spark, data_dir)
    attribution = SearchAttribution(workspace.folder / "attribution")
    await_queries(
        attribution.start(workspace.stream("client_calls"), workspace.settings)
    )
    return attribution.read().select(
        "call_id", "product_id", "search_call_id", "query_text"
    )


def recommend_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle recommendation requests to one per user per minute and return those forwarded."""
    workspace = Workspace(spark, data_dir)
    throttle = RequestThrottle(workspace.folder / "throttle")
    await_queries(throttle.start(workspace.stream("recommend_log"), workspace.settings))
    return throttle.read()


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users from recommendation requests."""
    return estimate_active_users(
        parse_requests(read_table(spark, data_dir, "recommend_log")).distinct()
    )


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-purchased products for each product."""
    return baskets.find_co_purchased_products(
        baskets.build_daily_baskets(_read_purchases(spark, data_dir))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four products that appear in at least three baskets."""
    return baskets.find_frequent_itemsets(
        baskets.build_daily_baskets(_read_purchases(spark, data_dir))
    )


def product_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over purchase sequences."""
    return baskets.compute_product_page_rank(_read_purchases(spark, data_dir))


def shopper_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logins that are linked through shared terminals."""
    return resolve_identity_groups(read_table(spark, data_dir, "client_calls"))


def recommend_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products on sale per requesting user and return the published responses."""
    workspace = Workspace(spark, data_dir)
    users = parse_requests(workspace.table("recommend_log")).select("login").distinct()
    purchases = _read_purchases(spark, data_dir)
    on_sale = get_products_on_sale(
        workspace.table("product_log"), workspace.banned.newest
    )
    response_topic = workspace.topics.topic(RECOMMENDATION_RESPONSES)
    recommendations = recommend(
        users, purchases, baskets.build_daily_baskets(purchases), on_sale
    )
    response_topic.publish(build_response_messages(recommendations))
    return parse_response_messages(response_topic.read())


def recommend_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per shopper using item similarity from all earlier purchases."""
    return recommend_by_item_similarity(_read_purchases(spark, data_dir), TRAINING_END)
