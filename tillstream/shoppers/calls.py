"""Shop client commands and the messages they publish."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillstream.functions.payloads import build_order_json, build_request_json
from tillstream.functions.text import is_filled
from tillstream.functions.times import to_micros, micros_between
from tillstream.operators.timeline import Timeline
from tillstream.sources.topics import (
    ORDERS,
    RECOMMENDATIONS,
    TopicStore,
    build_message_columns,
)

# Shop client commands.
SEARCH = "search"
RECOMMEND = "recommend"
ORDER = "order"

CALL_ORDER = ("called_at", "call_id")
# Maximum time between a search and a purchase attributed to it.
SEARCH_ATTRIBUTION_WINDOW = timedelta(minutes=30)


def searches(calls: DataFrame) -> DataFrame:
    """Return search calls with a non-null ``query_text``."""
    search_calls = calls.filter((col("command") == SEARCH) & col("arg1").isNotNull())
    return search_calls.select(
        *CALL_ORDER, "terminal_id", "login", col("arg1").alias("query_text")
    )


def get_purchases(calls: DataFrame) -> DataFrame:
    """Return order calls that have a ``product_id``, regardless of quantity."""
    order_calls = calls.filter((col("command") == ORDER) & is_filled("arg1"))
    return order_calls.select(
        *CALL_ORDER, "terminal_id", "login", col("arg1").alias("product_id")
    )


def build_order_messages(calls: DataFrame) -> DataFrame:
    """Build one message for the orders topic per order call, without validation."""
    payload = build_order_json(col("arg1"), col("arg2"), col("called_at"))
    message_cols = build_message_columns(
        payload, at=col("called_at"), call_id=col("call_id")
    )
    return calls.filter(col("command") == ORDER).select(message_cols)


def build_request_messages(calls: DataFrame) -> DataFrame:
    """Build one message for the recommendations topic per recommend call."""
    message_cols = build_message_columns(
        build_request_json(col("arg1")), at=col("called_at"), call_id=col("call_id")
    )
    return calls.filter(col("command") == RECOMMEND).select(message_cols)


def submit_calls(
    calls: DataFrame, topics: TopicStore, label: str | None = None
) -> None:
    """Publish every order and recommend call to its topic."""
    topics.topic(ORDERS).publish(build_order_messages(calls), label)
    topics.topic(RECOMMENDATIONS).publish(build_request_messages(calls), label)


def attribute_purchases_to_searches(
    purchases: DataFrame,
    search_calls: DataFrame,
    window: timedelta = SEARCH_ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Add the ``search_call_id`` and ``query_text`` of the search that led to each purchase.

    Uses last-touch attribution per terminal. Both are null if no prior search is within ``window``.
    """
    search = struct(*CALL_ORDER, "query_text").alias("search")
    terminal_searches = search_calls.filter(col("terminal_id").isNotNull()).withColumn(
        "search", search
    )
    timeline = Timeline.by_time(["terminal_id"], CALL_ORDER)
    joined = timeline.asof_join(purchases, terminal_searches, ["search"])
    in_window = micros_between("search.called_at", "called_at") <= to_micros(window)
    attribution_cols = {
        "search_call_id": when(in_window, col("search.call_id")),
        "query_text": when(in_window, col("search.query_text")),
    }
    return joined.withColumns(attribution_cols).drop("search")
