"""Tests for the order jobs, using small synthetic datasets."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    record,
    rows,
)
from tillstream.functions.times import HOUR
from tillstream.logs import standby
from tillstream.orders.archive import OrderArchive
from tillstream.orders.records import quarantine
from tillstream.orders.totals import TotalsIndex, parse_total_messages
from tillstream.sources.tables import RECORD_SCHEMA
from tillstream.sources.topics import decode_key_and_value
from tillstream.streaming import windows
from tillstream.streaming.closed_hours import WatermarkedHourlyAggregator
from tillstream.streaming.heavy_hitters import HeavyHitters
from tillstream.streaming.runner import await_queries, run_jobs
from tillstream.streaming.totals import (
    EXACT_TOTAL_SCHEMA,
    start_deduplicated_totals,
    start_topic_totals,
)


def order(
    offset: int, product: str, quantity: int = 1, placed: datetime = at(), logged=None
) -> tuple:
    fields = f'"productId":"{product}","quantity":{quantity},"timestamp":{int(placed.timestamp())}'
    return record(offset, f"{{{fields}}}", logged or placed)


@pytest.fixture
def log(spark):
    return lambda *records: create_df(spark, RECORD_SCHEMA, records)


def test_totals_republish_all_products_only_after_new_orders(log, topics, settings):
    orders = topics.topic("orders")
    stats = topics.topic("order_stats")
    # Between these two batches, the job runs once with no new write and once after an empty write.
    first_batch = [order(0, "a", 2), order(1, "b")]
    second_batch = [order(2, "a", 5), record(3, "broken")]
    for batch in (first_batch, None, [], second_batch):
        if batch is not None:
            orders.append(log(*batch))
        await_queries(start_topic_totals(orders, stats, settings, "earliest"))
    first_df, second_df = (
        published_df.select(decode_key_and_value()) for published_df in stats.writes()
    )
    unchanged = ("b", '{"productId":"b","totalQuantity":1}')
    assert_rows_equal(
        first_df, [("a", '{"productId":"a","totalQuantity":2}'), unchanged]
    )
    assert_rows_equal(
        second_df,
        [("a", '{"productId":"a","totalQuantity":7}'), unchanged, (None, "{}")],
    )
    assert settings.checkpoints.names() == ["order_stats"]


def test_totals_skip_existing_orders_only_on_first_start(log, topics, settings):
    orders = topics.topic("orders")
    stats = topics.topic("order_stats")
    for offset, product in enumerate(["before", "while-stopped"]):
        orders.append(log(order(offset, product)))
        await_queries(start_topic_totals(orders, stats, settings))
    assert [key for key, _ in rows(stats.read().select(decode_key_and_value()))] == [
        "while-stopped"
    ]


@pytest.mark.parametrize(
    ("horizon", "counted"), [(None, 2), (HOUR, 2), (timedelta(0), 3)]
)
def test_replays_are_deduplicated_within_replay_horizon(
    log, topics, settings, horizon, counted
):
    orders = topics.topic("orders")
    stats = topics.topic("order_stats")
    settings = replace(settings, replay_horizon=horizon)
    for batch in (
        [order(0, "a")] * 50,
        [order(1, "a", placed=at(days=-400))],
        [order(0, "a")],
    ):
        orders.append(log(*batch))
        await_queries(start_deduplicated_totals(orders.stream(), stats, settings))
    totals_df = parse_total_messages(stats.last_per_key(), EXACT_TOTAL_SCHEMA)
    assert_rows_equal(totals_df, [("a", counted, counted)])


def test_every_record_is_either_accepted_or_quarantined(spark, log, folder):
    valid_order = order(0, "a", -1)
    invalid_order = order(1, "")
    rejected_df = quarantine(
        log(valid_order, valid_order, invalid_order, invalid_order),
        folder / "accepted",
        folder / "rejected",
    )
    assert_rows_equal(rejected_df.select("offset_no", "reason"), [(1, "no_product")])
    assert_rows_equal(
        spark.read.parquet((folder / "accepted").path), [(0, 0, "a", -1, at(), at())]
    )


def test_late_order_updates_only_its_date_partition(log, folder):
    archive = OrderArchive(folder / "archive")
    first_order = order(0, "a")
    second_order = order(1, "b", placed=at(days=1))
    late_order = order(2, "c", logged=at(days=5))
    archive.load(log(first_order, second_order))
    files_before = set(archive.read().inputFiles())
    for _ in range(2):
        archive.load(log(second_order, late_order, late_order))
    [added_file] = set(archive.read().inputFiles()) ^ files_before
    assert "order_date=2025-03-03" in added_file
    assert_rows_equal(archive.read().select("product_id"), zip("abc"))


def test_totals_index_load_is_idempotent(log, folder):
    index = TotalsIndex(folder / "totals")
    first_week = [order(0, "a", 2), order(1, "b", 3)]
    index.load(log(*first_week))
    index.load(log(*first_week, order(2, "a", 5, at(days=7))))
    assert_rows_equal(
        index.read(), [("a", 7, 2, date(2025, 3, 10)), ("b", 3, 1, date(2025, 3, 3))]
    )


def test_closed_windows_are_final_and_account_for_every_order(
    log, folder, topics, settings, crash_after_every_write
):
    orders = topics.topic("orders")
    aggregator = WatermarkedHourlyAggregator(folder / "hours", grace=HOUR, witnesses=1)
    on_time_order = order(0, "a", 1)

    def process_batch(*records) -> list:
        orders.append(log(*records))
        queries = list(aggregator.start(orders.stream(), settings))
        await_queries(*queries)
        return queries

    future_order = order(7, "a", 40, at(days=27_000))
    process_batch(
        on_time_order, order(1, "a", 10, at(days=900), logged=at()), future_order
    )
    assert aggregator.read().isEmpty()

    grace_period_order = order(2, "a", 2, at(60), logged=at(hours=2, seconds=-1))
    late_order = order(3, "a", 20, at(60), logged=at(hours=2))
    orders.append(
        log(
            on_time_order, grace_period_order, late_order, order(4, "b", 4, at(hours=3))
        )
    )
    crash_after_every_write(
        folder.path, lambda: run_jobs(aggregator.start(orders.stream(), settings))
    )
    assert_rows_equal(aggregator.read(), [(at(), "a", 2, 3)])

    _, totals_query = process_batch(
        on_time_order, order(5, "a", 30), order(6, "c", 5, at(hours=9))
    )
    assert_rows_equal(aggregator.read(), [(at(), "a", 2, 3), (at(hours=3), "b", 1, 4)])
    expected_reasons = [(1, "ahead"), (3, "late"), (5, "after_close"), (7, "ahead")]
    assert_rows_equal(
        aggregator.set_aside().select("offset_no", "reason"), expected_reasons
    )
    state_operators = [
        operator
        for progress in totals_query.recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsRemoved for operator in state_operators) > 0
    assert sum(operator.numRowsDroppedByWatermark for operator in state_operators) == 0


def test_outlier_log_timestamp_does_not_close_windows(log, folder, topics, settings):
    orders = topics.topic("orders")
    aggregator = WatermarkedHourlyAggregator(folder / "hours", grace=HOUR)
    outliers = [
        order(1, "refused", logged=at(days=30)),
        order(2, "admitted", placed=at(days=30)),
    ]
    batches = [
        [order(0, "a"), *outliers, *outliers],
        [order(n, "a", placed=at(60)) for n in (3, 4)],
        [order(n, "b", placed=at(hours=5)) for n in (5, 6, 7)],
    ]
    for batch in batches:
        assert aggregator.read().isEmpty()
        orders.append(log(*batch))
        run_jobs(aggregator.start(orders.stream(), settings))
    assert_rows_equal(aggregator.read(), [(at(), "a", 3, 3)])

    orders.append(log(*(order(n, "c", placed=at(days=31)) for n in (8, 9, 10))))
    run_jobs(aggregator.start(orders.stream(), settings))
    assert_rows_equal(
        aggregator.read().select("product_id"), [("a",), ("admitted",), ("b",)]
    )
    assert_rows_equal(
        aggregator.set_aside().select("offset_no", "reason"), [(1, "late")]
    )


def test_heavy_hitters_stay_within_error_bounds_with_few_counters(
    log, folder, topics, settings, crash_after_every_write
):
    rng, num_counters = random.Random(3), 20
    orders = topics.topic("orders")
    heavy_hitters = HeavyHitters(folder / "summary", num_counters)
    true_counts = Counter()
    for popular_product in ("early", "late", "late"):
        products = [
            rng.choice([popular_product, "steady", str(rng.random())])
            for _ in range(300)
        ]
        true_counts.update(products)
        orders.append(log(*(order(n, product) for n, product in enumerate(products))))
        crash_after_every_write(
            folder.path,
            lambda: await_queries(heavy_hitters.start(orders.stream(), settings)),
        )
        assert heavy_hitters.summaries.read_last().count() <= num_counters + 1
    estimates = rows(heavy_hitters.read(share=0.08))
    assert [product for product, _, _ in estimates] == ["early", "late", "steady"]
    for product, estimate, total in estimates:
        assert total == 900
        assert 0 <= true_counts[product] - estimate <= total / num_counters


def test_standby_catch_up_is_idempotent(log, folder, topics):
    source_df = log(*(order(n, "a") for n in (0, 1, 1, 5)))
    replica = topics.topic("orders")
    offsets_table = standby.get_offsets_table(folder / "positions")
    # Simulate a run that stopped after copying a record but before committing its offset.
    replica.append(log(order(0, "a")))
    assert_rows_equal(
        standby.catch_up(source_df, replica, offsets_table).select("offset_no"),
        [(1,), (5,)],
    )
    assert_rows_equal(offsets_table.read(), [("orders", 0, 6)])
    assert standby.catch_up(source_df, replica, offsets_table).isEmpty()


@pytest.mark.parametrize(
    "copied",
    [[], [record(0, "b")], [record(0, "a")] * 3, [record(0, None, key=b"a")]],
    ids=["missing", "altered", "repeated", "moved"],
)
def test_verify_standby_raises_on_mismatch(log, copied):
    with pytest.raises(standby.StandbyMismatchError):
        standby.verify_standby(log(record(0, "a")), log(*copied))


def test_trending_avoids_shuffling_raw_timestamps_and_exploded_windows(
    log, folder, topics, settings
):
    orders = topics.topic("orders")
    trending = windows.TrendingProducts(folder / "trending")
    orders.append(log(order(0, "a")))
    with (
        patch.object(
            windows, "without_replays", side_effect=windows.without_replays
        ) as dedup_spy,
        patch.object(
            trending._ranks, "upsert", side_effect=trending._ranks.upsert
        ) as upsert_spy,
    ):
        await_queries(trending.start(orders.stream(), settings))
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        get_physical_plan(upsert_spy.call_args.args[0]),
    )
    assert [re.sub(r"#\d+", "", key) for key in shuffle_keys] == [
        "product_id",
        "window_start",
    ]
    assert "ordered_at" not in dedup_spy.call_args.args[0].columns


def test_trending_deduplicates_replays_and_includes_late_orders(
    log, folder, topics, settings
):
    orders = topics.topic("orders")
    trending = windows.TrendingProducts(folder / "trending", 2 * HOUR, HOUR, k=1)
    early_order = order(0, "b", 2)
    next_hour_order = order(1, "b", 3, at(hours=1))
    # The last three are synthetic invalid records.
    first_batch = [
        early_order,
        early_order,
        next_hour_order,
        record(2, None),
        record(3, "broken"),
        order(4, ""),
    ]
    for batch in (
        first_batch,
        [early_order],
        [order(5, "a", 7, at(minutes=59), at(days=9))],
    ):
        orders.append(log(*batch))
        await_queries(trending.start(orders.stream(), settings))
    top_product_by_hour = {-1: ("a", 1, 7), 0: ("b", 2, 5), 1: ("b", 1, 3)}
    assert_rows_equal(
        trending.read(),
        [(at(hours=hour), 1, *row) for hour, row in top_product_by_hour.items()],
    )
