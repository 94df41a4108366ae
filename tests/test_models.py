"""Evaluate the model-based queries on held-out data."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

TRAINING_END = datetime(2025, 4, 14, tzinfo=UTC)


@pytest.fixture(scope="module")
def data_dir(data_dirs) -> str:
    return data_dirs["sf0.1"]


@pytest.fixture(scope="module")
def catalog(sql) -> pd.DataFrame:
    return sql("SELECT product_id, category, blocked, logged_at FROM current_listings")


def test_recommendations_beat_popularity_baseline(query, sql):
    purchases = sql(
        "SELECT login, product_id, called_at FROM purchases WHERE login IS NOT NULL"
    )
    is_train = purchases.called_at < TRAINING_END
    train, holdout = (
        set(zip(df.login, df.product_id))
        for df in (purchases[is_train], purchases[~is_train])
    )
    buyer_counts = Counter(product for _, product in train)
    logins = {login for login, _ in train}
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (login, product)
        for login in logins
        for product in islice(
            (item for item in bestsellers if (login, item) not in train), 10
        )
    }
    result = query("recommend_learned").sort_values(["login", "rank"])
    recommended = set(zip(result.login, result.product_id))
    assert Counter(login for login, _ in recommended) == dict.fromkeys(logins, 10)
    assert not recommended & train
    assert result.groupby("login").score.is_monotonic_decreasing.all()
    assert len(recommended & holdout) >= 1.3 * len(baseline & holdout) > 0


def test_predicted_categories_beat_majority_class_baseline(query, catalog):
    is_train = (catalog.category.fillna("") != "") & (catalog.logged_at < TRAINING_END)
    train_labels = catalog.category[is_train]
    result = query("category_fill_learned")
    assert sorted(result.product_id) == sorted(catalog.product_id[~is_train])
    assert result.predicted_category.isin(train_labels).all()
    labeled = result[result.category.fillna("") != ""]
    accuracy = (labeled.predicted_category == labeled.category).mean()
    assert accuracy >= (labeled.category == train_labels.mode()[0]).mean() + 0.25


def test_review_risk_meets_auc_threshold(query, catalog):
    holdout = catalog[catalog.logged_at >= TRAINING_END]
    result = query("screen_review_learned")
    expected_labels = sorted(zip(holdout.product_id, holdout.blocked))
    assert sorted(zip(result.product_id, result.blocked)) == expected_labels
    assert result.risk.between(0, 1).all()
    risks = result.risk.to_numpy()
    differences = np.subtract.outer(risks[result.blocked], risks[~result.blocked])
    assert (np.sign(differences).mean() + 1) / 2 >= 0.7


def test_forecasts_beat_seasonal_naive_baseline(query, orders):
    daily_counts = Counter(zip(orders.product_id, orders.log_date))
    train_counts = orders.product_id[orders.log_date < date(2025, 4, 21)].value_counts()
    result = query("demand_forecast")
    product_days = list(zip(result.product_id, result.log_date))
    baseline = [
        daily_counts[product, day - timedelta(days=7)] for product, day in product_days
    ]
    assert Counter(result.product_id) == dict.fromkeys(
        train_counts.index[train_counts >= 20], 7
    )
    assert list(result.actual) == [daily_counts[key] for key in product_days]
    assert (result.forecast >= 0).all()
    assert (result.forecast - result.actual).abs().sum() < (
        result.actual - baseline
    ).abs().sum()


def test_segments_are_compact_and_well_separated(query, orders):
    counts = pd.crosstab(orders.product_id, orders.ordered_at.dt.hour)
    counts = counts[counts.sum(axis=1) >= 30]
    result = query("product_demand_segments").set_index("product_id").sort_index()
    assert result.order_count.to_dict() == counts.sum(axis=1).to_dict()
    assert result.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.segment).mean()
    distances = np.array(
        [((profiles - centroids.loc[n]) ** 2).sum(axis=1) for n in range(4)]
    )
    assigned_distances = distances[result.segment, np.arange(len(result))]
    assert (assigned_distances <= distances.min(axis=0)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.65 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_reranking_improves_mean_reciprocal_rank_of_converted_hits(query, sql):
    result = query("search_rerank_learned")
    impressions = sql(
        "SELECT called_at FROM response_hits JOIN client_calls USING (call_id)"
    )
    assert len(result) == (impressions.called_at >= TRAINING_END).sum()
    for _, hits in result.groupby("call_id"):
        assert sorted(hits.new_position) == list(range(1, len(hits) + 1))
    converted_hits = result[result.converted.eq(True)]
    assert (1 / converted_hits.new_position).mean() > (
        1 / converted_hits.position
    ).mean()
