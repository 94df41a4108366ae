"""Test the approximate queries against exact results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def named_rows(sql) -> pd.DataFrame:
    return sql(
        "SELECT productId, logged_at::DATE AS day FROM parsed_orders WHERE productId <> ''"
    )


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_products_within_tolerance(query, named_rows):
    periods = {
        "day": named_rows.day,
        "week": named_rows.day.map(lambda day: day - timedelta(days=day.weekday())),
    }
    ids_by_period = {("all", None): named_rows.productId}
    for grain, starts in periods.items():
        ids_by_period |= {
            (grain, start): ids for start, ids in named_rows.productId.groupby(starts)
        }
    result_df = query("distinct_products_approx")
    assert len(result_df) == len(ids_by_period)
    for grain, start, row_count, estimate in result_df.itertuples(index=False):
        assert row_count == len(ids_by_period[grain, start])
        assert is_close_count(estimate, ids_by_period[grain, start].nunique())


def test_approx_heavy_hitters_within_tolerance(query, named_rows):
    exact_counts = named_rows.productId.value_counts()
    total_rows = len(named_rows)
    result_df = query("order_heavy_hitters_approx").set_index("product_id")
    assert (result_df.total_rows == total_rows).all()
    assert set(exact_counts.index[exact_counts >= 0.005 * total_rows]) <= set(
        result_df.index
    )
    assert (exact_counts[result_df.index] >= 0.004 * total_rows).all()
    assert (
        (result_df.estimated_rows - exact_counts[result_df.index]).abs()
        <= 0.001 * total_rows
    ).all()


def test_approx_delay_quantiles_within_rank_tolerance(query, orders):
    delays_by_day = (
        (orders.logged_at - orders.ordered_at)
        .dt.total_seconds()
        .groupby(orders.log_date)
    )
    result_df = query("order_delay_quantiles_approx")
    assert len(result_df) == delays_by_day.ngroups
    for day, count, *estimates in result_df.itertuples(index=False):
        sorted_delays = sorted(delays_by_day.get_group(day))
        assert count == len(sorted_delays)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.005) * count), count - 1)
            assert sorted_delays[min_rank] <= estimate <= sorted_delays[max_rank]


def test_approx_active_users_within_tolerance(query, sql):
    requests_df = sql("SELECT login, logged_at::DATE AS day FROM requests")
    result_df = query("active_users_approx")
    assert dict(zip(result_df.log_date, result_df.requests)) == Counter(requests_df.day)
    for day, _, daily_users, weekly_users in result_df.itertuples(index=False):
        for estimate, window_days in ((daily_users, 1), (weekly_users, 7)):
            in_window = requests_df.day.between(
                day - timedelta(days=window_days - 1), day
            )
            assert is_close_count(estimate, requests_df.login[in_window].nunique())
