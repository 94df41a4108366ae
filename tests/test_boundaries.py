"""Boundary tests for the built-in queries, using synthetic input and hand-computed results."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    at,
    record,
    run_checks_concurrently,
)
from tillstream.plans import get_all_queries
from tillstream.sources.tables import SCHEMAS

BROKER = ("A", "kafka_brokers", "b1")


def readings(
    values: dict[float, float | None], instance="b1", metric="up"
) -> list[tuple]:
    return [
        (at(s), "A", "kafka_brokers", instance, metric, "", v)
        for s, v in values.items()
    ]


def order(offset: int, product: str, seconds: float, quantity: int = 1) -> tuple:
    fields = {
        "productId": product,
        "quantity": quantity,
        "timestamp": int(at(seconds).timestamp()),
    }
    return record(offset, json.dumps(fields), at(seconds))


def make_listing_record(offset: int, seconds: float = 0, **fields) -> tuple:
    return record(offset, json.dumps(fields), at(seconds), topic="products_raw")


def searches(*texts: str) -> list[tuple]:
    return [(n, at(n), 1, None, "search", text, None) for n, text in enumerate(texts)]


SECONDS_PER_DAY = 86_400
BANNED_LISTS = [
    (1, at(10), b"rifle\nrif"),
    (2, at(20), b"\xff"),
    (3, at(30), b" POISON \nrif"),
]
SCREENING_TABLES = {
    "banned_lists": BANNED_LISTS,
    "product_log": [
        make_listing_record(0, 9, id="early", name="Rifle"),
        *[make_listing_record(1, 10, id="sharp", name="Rifle")] * 2,
        make_listing_record(2, 25, id="vial", name="Poison"),
        make_listing_record(3, 30, id="tariff", name="Mug"),
    ],
}
CATALOG_TABLES = {
    "banned_lists": BANNED_LISTS,
    "client_calls": searches("Red red KETTLE", "Red red KETTLE", "kett"),
    "order_log": [order(0, "c", 0, 5), order(1, "a", 0, 5), order(1, "a", 0, 5)],
    "product_log": [
        make_listing_record(0, id="a", name="Red kettle", category="K", price=3),
        make_listing_record(1, id="b", name="kettle, red", category="K", price=9),
        make_listing_record(2, id="c", name="Big red kettle"),
        make_listing_record(3, id="d", name="Red mug", price=1),
        make_listing_record(
            4, id="e", name="Red poison kettle", category="K", price=99
        ),
    ],
}
CASES = {
    "broker_down_alerts": (
        {
            "metric_samples": readings(
                {0: 0, 59.999: 0, 70: 1, 100: 0, 130: None, 160: 0, 170: 2}
            )
        },
        [
            (
                "A",
                "b1",
                "",
                "KafkaBrokerDown",
                "critical",
                at(100),
                at(160),
                at(160),
                at(170),
            )
        ],
    ),
    "alert_notifications": (
        {
            "metric_samples": readings({0: 0, 60: 0, 1_860: 1})
            + readings({1_800: 0, 1_860: 0, 3_660: 1}, "b2")
        },
        [
            ("A", "KafkaBrokerDown", "firing", at(60), ["b1"]),
            ("A", "KafkaBrokerDown", "firing", at(1_860), ["b2"]),
            ("A", "KafkaBrokerDown", "resolved", at(3_660), ["b1", "b2"]),
        ],
    ),
    "all_brokers_down": (
        {
            "metric_samples": readings({0: 0, 70: 1, 100: 0, 159.5: 1, 200: 0})
            + readings({10: 0, 300: 0}, "b2")
        },
        [("A", at(10), at(70), 60.0, 2), ("A", at(200), None, 100.0, 2)],
    ),
    "target_availability": (
        {
            "metric_samples": readings(
                {0: 0, 15: 2, 30: float("nan"), 3_599: 1, 3_600: 0}
            )
            * 2
        },
        [(*BROKER, "", at(), 3, 1, 2 / 3, 1), (*BROKER, "", at(3_600), 1, 1, 0.0, 1)],
    ),
    "scrape_gaps": (
        {"metric_samples": readings({0: 1, 22.499: 0, 44.999: 1, 105: 1})},
        [
            (*BROKER, "", at(22.499), at(44.999), 1),
            (*BROKER, "", at(44.999), at(105), 3),
        ],
    ),
    "counter_rates": (
        {
            "metric_samples": readings(
                {0: 50, 100: 80, 150: 80, 200: 10, 300: 15}, metric="n_total"
            )
        },
        [
            (*BROKER, "n_total", "", at(), 40.0, 1, 0.2),
            (*BROKER, "n_total", "", at(300), 5.0, 0, 0.05),
        ],
    ),
    "metric_downsample": (
        {"metric_samples": readings({n: 20 - n for n in range(20)}, metric="wait")},
        [(*BROKER, "wait", "", at(), 20, 1.0, 20.0, 10.5, 1.0, 19.0)],
    ),
    "topic_offset_audit": (
        {
            "order_log": [
                order(n, "a", s) for n, s in [(5, 9), (6, 9), (6, 9), (9, 1), (11, 8)]
            ]
        },
        [("orders", 0, 4, 1, 5, 11, 2, 2, 2)],
    ),
    "topic_throughput": (
        {
            "order_log": [
                record(0, "яя", partition=7),
                *[record(0, None, at(3_599), 3)] * 2,
            ]
        },
        [("orders", at(), 2, 1, 4, 4, 3, 0.5)],
    ),
    "consumer_lag": (
        {
            "order_log": [order(4, "a", 10), order(9, "a", 20)],
            "consumer_commits": [
                (n, "totals", "orders", 0, at(seconds), committed_offset)
                for n, (seconds, committed_offset) in enumerate(
                    [(9, 0), (10, 7), (15, None), (20, 6)]
                )
            ],
        },
        [
            (0, "totals", "orders", 0, None, None, False),
            (1, "totals", "orders", 0, 5, 0, False),
            (3, "totals", "orders", 0, 10, 4, True),
        ],
    ),
    "order_resend_suspects": (
        {
            "order_log": [
                record(n, '{"productId":"a"}', at(s))
                for n, s in enumerate([0, 10, 20, 30.001])
            ]
            * 2
        },
        [(0, 1, 0, 0, "a", None), (0, 2, 0, 1, "a", None)],
    ),
    "order_demand_spikes": (
        {
            "order_log": [
                order(n, product, day * SECONDS_PER_DAY)
                for n, (product, day) in enumerate(
                    [
                        *zip("a" * 14 + "b" * 15, [0] * 29),
                        *zip("ab" * 10 + "c" * 9, [7] * 29),
                    ]
                )
            ]
        },
        [("a", date(2025, 3, 10), 10, 2.0)],
    ),
    "order_price_asof": (
        {
            "order_log": [order(0, "a", 9), order(1, "a", 10, -3), order(2, "a", 20)],
            "product_log": [
                make_listing_record(0, 10, id="a", price=1),
                make_listing_record(1, 10, id="a", price="2.005"),
                make_listing_record(2, 20, id="a"),
            ],
        },
        [
            (0, 0, "a", at(9), 1, None, None),
            (0, 1, "a", at(10), -3, Decimal("2.01"), Decimal("-6.03")),
            (0, 2, "a", at(20), 1, None, None),
        ],
    ),
    "category_top_products": (
        {
            "order_log": [
                order(0, "b", 0),
                order(1, "a", 7 * SECONDS_PER_DAY - 1),
                order(2, "a", 7 * SECONDS_PER_DAY, 0),
            ],
            "product_log": [
                make_listing_record(n, id=product_id, category="K")
                for n, product_id in enumerate("ab")
            ],
        },
        [
            (date(2025, 3, 3), "K", 1, "a", None, 1),
            (date(2025, 3, 3), "K", 2, "b", None, 1),
        ],
    ),
    "screen_block_reasons": (
        SCREENING_TABLES,
        [
            (0, 0, "early", "Rifle", ["rif"]),
            (0, 1, "sharp", "Rifle", ["rif"]),
            (0, 2, "vial", "Poison", ["poison"]),
            (0, 3, "tariff", "Mug", ["rif"]),
        ],
    ),
    "screen_recheck": (
        SCREENING_TABLES,
        [
            (0, 0, "early", "withdraw", "rif", None),
            (0, 2, "vial", "withdraw", "poison", 1),
        ],
    ),
    "banned_term_periods": (
        SCREENING_TABLES,
        [
            ("poison", 3, at(30), None, 0, 0),
            ("rif", 1, at(10), None, 2, 1),
            ("rifle", 1, at(10), at(30), 1, 0),
        ],
    ),
    "search_match_counts": (
        CATALOG_TABLES,
        [("Red red KETTLE", 2, 4, 1), ("kett", 1, 0, 0)],
    ),
    "search_category_facets": (
        CATALOG_TABLES,
        [
            ("Red red KETTLE", "K", 2, Decimal(3), Decimal(9)),
            ("Red red KETTLE", None, 2, 1, 1),
        ],
    ),
    "search_bestsellers_first": (
        CATALOG_TABLES,
        [
            ("Red red KETTLE", 1, "a", "Red kettle", Decimal(3), 5),
            ("Red red KETTLE", 2, "c", "Big red kettle", None, 5),
            ("Red red KETTLE", 3, "b", "kettle, red", Decimal(9), 0),
        ],
    ),
}


def check_case(spark, folder, name: str) -> None:
    tables, expected = CASES[name]
    (folder / name).mkdir()
    for table, schema in SCHEMAS.items():
        path = folder / name / f"{table}.parquet"
        pq.write_table(create_arrow_table(schema, tables.get(table, [])), path)
    assert_rows_equal(get_all_queries()[name](spark, str(folder / name)), expected)


@pytest.fixture(scope="module")
def await_check(request, spark, tmp_path_factory):
    yield from run_checks_concurrently(
        request, partial(check_case, spark, tmp_path_factory.mktemp("cases"))
    )


@pytest.mark.parametrize("name", CASES)
def test_query_handles_boundary_conditions(await_check, name):
    await_check(name=name)
