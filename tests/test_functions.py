"""Tests for text, time and payload expressions. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, struct

from tests.support import at, create_df, get_physical_plan, record
from tillstream.functions import payloads, sketches, text, times
from tillstream.orders.records import get_valid_order_rows, parse_orders
from tillstream.sources.tables import RECORD_SCHEMA, read_table

MALFORMED_ORDER = (False, None, None, None)


def assert_maps(spark, function, cases: dict, sql_type: str = "string") -> None:
    """Assert that a column expression maps each key of ``cases`` to its value."""
    input_df = create_df(spark, f"value {sql_type}", [(value,) for value in cases])
    results = input_df.select(function(F.col("value"))).toArrow()[0].to_pylist()
    actual = [
        tuple(result.values()) if isinstance(result, dict) else result
        for result in results
    ]
    assert dict(zip(cases, actual)) == cases


def order(product: str = '"a"', quantity: str = "2", timestamp: str = "9") -> str:
    return f'{{"productId":{product},"quantity":{quantity},"timestamp":{timestamp}}}'


def test_lines_splits_only_on_lf_and_cr(spark):
    cases = {
        None: [],
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\n\r\n": ["a", ""],
        "\ufeffa\x0b\x85\u2028": ["\ufeffa\x0b\x85\u2028"],
    }
    assert_maps(spark, text.lines, cases)


def test_stripping_removes_control_characters_but_keeps_non_breaking_spaces(spark):
    assert_maps(
        spark, text.stripped, {"\t\x00 a b\x1f ": "a b", "\xa0a ": "\xa0a", " ": ""}
    )


def test_tokenization_preserves_decimal_numbers(spark):
    cases = {
        None: [],
        "?!": [],
        "Сок 0,75 л, 2.5%": ["сок", "0,75", "л", "2.5"],
        "Wi-Fi tea_set x1.5": ["wi", "fi", "tea_set", "x1", "5"],
    }
    assert_maps(spark, text.tokens, cases)


def test_invalid_bytes_become_replacement_characters(spark):
    assert_maps(spark, text.as_text, {b"a\xffb": "a\ufffdb", None: None}, "binary")


def test_date_and_week_start_use_utc(spark):
    cases = {
        at(): (date(2025, 3, 3), date(2025, 3, 3)),
        at(-1e-6): (date(2025, 3, 2), date(2025, 2, 24)),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC): (
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
    }
    assert_maps(
        spark,
        lambda ts: struct(times.utc_date(ts), times.week_start(ts)),
        cases,
        "timestamp",
    )


def test_ceil_timestamp_leaves_boundary_values_unchanged(spark):
    cases = {at(): at(), at(1e-6): at(60), at(60): at(60)}
    assert_maps(
        spark, lambda ts: times.ceil_timestamp(ts, times.MINUTE), cases, "timestamp"
    )


def test_distinct_count_estimate_ignores_row_order_and_duplicates(spark):
    df = spark.range(5_000).select(F.col("id").cast("string").alias("value"))
    variants = [df.coalesce(1), df.repartition(7), df.union(df).sort("value")]
    estimate_expr = sketches.estimate_distinct_count(
        sketches.build_distinct_sketch("value")
    )
    [estimate] = {variant_df.agg(estimate_expr).first()[0] for variant_df in variants}
    assert abs(estimate - 5_000) < 150


def test_invalid_value_nulls_only_the_affected_order_field(spark):
    cases = {
        order(): (True, "a", 2, 9),
        order(quantity='"3"'): (True, "a", None, 9),
        order(quantity="2.0"): (True, "a", None, 9),
        order(quantity="1e2"): (True, "a", None, 9),
        order(quantity="2147483647"): (True, "a", 2**31 - 1, 9),
        order(quantity="2147483648"): (True, "a", None, 9),
        order(timestamp=str(2**63)): (True, "a", 2, None),
        order(product="7"): (True, "7", 2, 9),
        order(product='{"b":1}'): (True, '{"b":1}', 2, 9),
        order(quantity='1,"quantity":5'): (True, "a", 5, 9),
        order(quantity='1,"quantity":"x"'): (True, "a", None, 9),
        order(quantity='"x","quantity":4'): (True, "a", 4, 9),
        order(quantity='1,"quantity":null'): (True, "a", None, 9),
        order(quantity='{"x":{"k":1,"k":2},"timestamp":5}'): (True, "a", None, 9),
        f" {order()} and more": (True, "a", 2, 9),
        '{"PRODUCTID":"a","quantity":1}': (True, None, 1, None),
        "{}": (True, None, None, None),
    }
    assert_maps(spark, payloads.order_fields, cases)


def test_invalid_syntax_marks_the_whole_order_as_malformed(spark):
    bad_tokens = [order(quantity=token) for token in ("two", "007", "+3", "", "NaN")]
    non_objects = [
        None,
        "",
        "null",
        "7",
        f"[{order()}]",
        order()[:-1],
        "\ufeff{}",
        "{'a':1}",
    ]
    cases = dict.fromkeys(
        [*bad_tokens, *non_objects, order(product='"a\tb"')], MALFORMED_ORDER
    )
    assert_maps(spark, payloads.order_fields, cases)
    assert_maps(spark, payloads.is_readable, dict.fromkeys(cases, False))


def test_plain_order_fast_path_matches_json_parser(spark):
    plain_orders = [
        order(f'"{product}"', quantity, timestamp)
        for product in ("", "a:b,c}", "ж\U0001f6d2", " {\x7f")
        for quantity in ("0", "-0", "-999999999", "999999999")
        for timestamp in ("0", "9" * 18)
    ]
    expected = {
        payload: (True, *json.loads(payload).values()) for payload in plain_orders
    }
    assert_maps(spark, payloads.is_plain_order, dict.fromkeys(plain_orders, True))
    assert_maps(spark, payloads.order_fields, expected)
    assert_maps(
        spark, lambda col: payloads.order_fields(concat(lit(" "), col)), expected
    )


def test_payload_fields_do_not_collide_with_internal_names(spark):
    cases = {
        order(quantity='2,"_fault":"{"'): (True, "a", 2, 9),
        order(quantity='"x","_fault":1'): (True, "a", None, 9),
    }
    assert_maps(spark, payloads.order_fields, cases)


def test_price_accepts_only_numbers_and_plain_decimal_strings(spark):
    numbers = {"5": "5.00", "5.005": "5.01", "-0.005": "-0.01", "1e2": "100.00"}
    valid = {**numbers, '"-12.5"': "-12.50"}
    invalid = [
        '"1e2"',
        '"7,5"',
        '" 7"',
        '"7."',
        '".5"',
        '"7\\n"',
        "1e8",
        "true",
        "[1]",
        "null",
    ]
    prices = {
        **{raw: Decimal(rounded) for raw, rounded in valid.items()},
        **dict.fromkeys(invalid),
    }
    cases = {f'{{"price":{raw}}}': price for raw, price in prices.items()}
    assert_maps(spark, lambda product: payloads.product_fields(product)["price"], cases)


def test_json_string_escapes_only_quotes_backslashes_and_control_characters(spark):
    cases = {None: '""', 'a"\\/é\x7f': '"a\\"\\\\/é\x7f"', "\t\x1f]": '"\\t\\u001F]"'}
    assert_maps(spark, payloads.json_string, cases)


def test_parse_orders_keeps_malformed_records(spark):
    records = create_df(
        spark, RECORD_SCHEMA, [record(0, None), record(1, b"\xff"), record(2, order())]
    )
    assert [row.quantity for row in parse_orders(records).collect()] == [None, None, 2]


def test_filters_do_not_repeat_parsing_and_unused_columns_are_pruned(spark, data_dirs):
    records = read_table(spark, data_dirs["sf0.001"], "order_log")
    plan = get_physical_plan(get_valid_order_rows(records, "quantity"))
    assert plan.count("from_json") == get_physical_plan(parse_orders(records)).count(
        "from_json"
    )
    assert (
        "ReadSchema: struct<offset_no:bigint,partition_no:bigint,payload:binary>"
        in plan
    )
