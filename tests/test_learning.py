"""Tests that models learn known patterns from synthetic rows without leaking post-cutoff data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, at, create_df, rows
from tillstream.catalog.categories import predict_categories
from tillstream.catalog.listings import PRODUCT_SCHEMA
from tillstream.operators.substrings import TermSet
from tillstream.orders.demand import forecast_demand, segment_by_time_of_day
from tillstream.screening.review import predict_review_risks
from tillstream.search.reranking import rerank
from tillstream.shoppers.tastes import recommend_by_item_similarity

TRAINING_END = date(2025, 4, 14)
EARLIER = at(days=42, seconds=-1)
LATER = at(days=42)
LISTING_SCHEMA = f"{PRODUCT_SCHEMA}, logged_at timestamp"
PURCHASE_SCHEMA = "called_at timestamp, call_id bigint, login string, product_id string"


@pytest.mark.parametrize("claimed", ["Tea", "Unheard of"])
def test_category_prediction_uses_text_and_ignores_claimed_category(spark, claimed):
    listings = [
        ("t1", "Green tea", "Tea", None, "loose leaves", EARLIER),
        ("t2", "Black tea", "Tea", None, None, EARLIER),
        ("t3", None, "Tea", None, None, EARLIER),
        ("l1", "Desk lamp", "Light", None, None, EARLIER),
        ("l2", "Floor lamp", "Light", None, None, EARLIER),
        ("new", "LAMP shade", claimed, Decimal(-1), None, LATER),
        ("unsorted", "", "", Decimal(0), "a lamp for the desk", EARLIER),
        ("blank", None, None, Decimal(5), None, LATER),
    ]
    predictions = predict_categories(
        create_df(spark, LISTING_SCHEMA, listings), TRAINING_END
    )
    expected = [
        ("new", claimed, "Light"),
        ("unsorted", "", "Light"),
        ("blank", None, "Tea"),
    ]
    assert_rows_equal(predictions, expected)


def test_review_risk_uses_context_words_and_excludes_banned_terms(spark):
    examples = [
        *[("Rifle with scope", EARLIER, True)] * 5,
        *[("Mug with handle", EARLIER, False)] * 9,
        ("Scope mount", LATER, False),
        ("Blue mug", LATER, False),
        ("RIFLE", LATER, True),
        (None, LATER, False),
    ]
    listings = [
        (f"{n:02}", name, None, None, None, *rest)
        for n, (name, *rest) in enumerate(examples)
    ]
    catalog = create_df(spark, f"{LISTING_SCHEMA}, blocked boolean", listings)
    terms = TermSet(create_df(spark, "term string", [("rifle",)]))
    risks = rows(predict_review_risks(catalog, terms, TRAINING_END))
    scope_risk, mug_risk, term_only_risk, blank_risk = (risk for _, _, risk in risks)
    assert 1 > scope_risk > blank_risk > mug_risk > 0
    assert term_only_risk == blank_risk


def test_recommends_the_most_similar_unpurchased_product_first(spark):
    held_out = {
        f"{group}-fan-{n}": f"{group}{n}" for group in ("tea", "tool") for n in range(4)
    }
    history = [
        (login, f"{product[:-1]}{n}")
        for login, product in held_out.items()
        for n in range(4)
    ]
    history = [
        (login, product) for login, product in history if product != held_out[login]
    ] * 2
    full_catalog_history = [("", product) for product in held_out.values()]
    purchases = [
        (EARLIER, n, *pair) for n, pair in enumerate(history + full_catalog_history)
    ]
    purchases += [(LATER, -1, "newcomer", "tea0"), (LATER, -2, "tea-fan-0", "novelty")]

    result_df = recommend_by_item_similarity(
        create_df(spark, PURCHASE_SCHEMA, purchases), TRAINING_END
    )
    assert_rows_equal(
        result_df.filter("rank = 1").select("login", "product_id"), held_out.items()
    )
    assert_rows_equal(
        result_df.groupBy("login").count(), [(login, 5) for login in held_out]
    )


def test_forecast_ignores_outliers_and_holdout_period(spark):
    counts = {("steady", -days_ago): 4 for days_ago in range(1, 29)}
    counts |= {
        ("steady", -3): 400,
        ("steady", 1): 9_000,
        ("rare", -1): 19,
        ("new", 0): 50,
    }
    daily_counts = [
        (name, TRAINING_END + timedelta(days), n) for (name, days), n in counts.items()
    ]
    input_df = create_df(
        spark, "product_id string, log_date date, order_count bigint", daily_counts
    )
    products, _, actual, forecast = zip(*rows(forecast_demand(input_df, TRAINING_END)))
    assert products == ("steady",) * 7
    assert actual == (0, 9_000, 0, 0, 0, 0, 0)
    assert set(forecast) <= {4, 5}


@pytest.mark.parametrize("peaks", [[0, 7, 13, 23], [5]])
def test_products_with_the_same_peak_hour_share_a_segment(spark, peaks):
    orders = [
        (f"{peak}-{order_count}", at(days=day, hours=peak))
        for peak in peaks
        for order_count in (29, 30, 45, 200)
        for day in range(order_count)
    ]
    input_df = create_df(spark, "product_id string, ordered_at timestamp", orders)
    peaks_by_segment = defaultdict(list)
    for _, _, peak_hour, segment in rows(segment_by_time_of_day(input_df)):
        peaks_by_segment[segment].append(peak_hour)
    assert sorted(peaks_by_segment.values()) == [[peak] * 3 for peak in peaks]


def test_rerank_puts_hits_most_likely_to_convert_first(spark):
    hits = [("Red kettle", 1.0), ("Red mug", 1.0), (None, None)]
    impressions = [
        (
            LATER if call_id < 3 else EARLIER,
            call_id,
            None,
            str(name),
            (call_id + n) % 3 + 1,
        )
        + ("red KETTLE", name, score, None, n == 0 and call_id >= 3)
        for call_id in range(33)
        for n, (name, score) in enumerate(hits)
    ]
    schema = (
        f"{PURCHASE_SCHEMA}, position int, arg1 string, name string, score double, price decimal(10,2), "
        "converted boolean"
    )
    reranked_df = rerank(
        create_df(spark, schema, impressions),
        create_df(spark, PURCHASE_SCHEMA, []),
        TRAINING_END,
    )
    top_hits = reranked_df.filter("new_position = 1").select("position", "product_id")
    assert_rows_equal(top_hits, [(position, "Red kettle") for position in (1, 2, 3)])
