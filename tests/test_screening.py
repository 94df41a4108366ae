"""Tests for screening with banned-term lists that change or are too large to send to every task."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, at, create_df, record, rows, run_sql
from tillstream.plans import get_all_queries, workspace
from tillstream.plans.definitions import load_definition
from tillstream.screening.lists import BannedLists, TermFile
from tillstream.screening.review import mask_terms
from tillstream.sources.stored import AppendTable
from tillstream.sources.tables import RECORD_SCHEMA, SCHEMAS, read_table
from tillstream.sources.topics import number_header
from tillstream.streaming.runner import stopping
from tillstream.streaming.screening import start_reloading_screening


def make_product_records(spark, step: int):
    """Create 'Rifle' and 'Poison' records logged ``step`` hours after the base timestamp."""
    names = enumerate(["Rifle", "Poison"], 2 * step)
    return create_df(
        spark, RECORD_SCHEMA, [record(n, name, at(hours=step)) for n, name in names]
    )


def test_running_screening_query_reloads_term_file(
    spark, folder, topics, settings, tmp_path, caplog
):
    raw = topics.topic("raw")
    products = topics.topic("products")
    term_file = TermFile(folder / "terms.txt", folder / "versions")
    live_settings = replace(settings, interval="0 seconds")
    query = start_reloading_screening(
        raw.stream(), products, term_file.versions, live_settings, by_logging_time=False
    )
    # The file starts out missing, gains terms, is deliberately corrupted, and is finally emptied.
    file_contents = [None, b"rifle\n", b"  POISON\r\nrifle\n", b"\xff\xfe", b""]
    with stopping(query):
        for step, content in enumerate(file_contents):
            if content is not None:
                (tmp_path / "terms.txt").write_bytes(content)
            raw.append(make_product_records(spark, step))
            query.processAllAvailable()
    assert_rows_equal(products.read().select("offset_no"), zip([0, 1, 3, 8, 9]))
    assert "[1, 4] cannot be loaded" in caplog.text


def test_restored_file_is_loaded_and_read_error_keeps_previous_list(
    folder, tmp_path, caplog
):
    active_path = tmp_path / "_banned.txt"
    backup_path = tmp_path / "backup.txt"
    term_file = TermFile(folder / active_path.name, folder / "versions")

    def load_latest_terms() -> list[tuple]:
        return rows(BannedLists(term_file.versions()).newest.terms)

    active_path.write_text("rifle")
    assert load_latest_terms() == [("rifle",)]
    backup_path.write_text("poison")
    os.utime(backup_path, (0, 0))
    backup_path.replace(active_path)
    assert load_latest_terms() == [("poison",)]

    # Hadoop stores checksums for files it writes, so an external edit causes a checksum error.
    active_path.unlink()
    (folder / active_path.name).write_bytes(b"first")
    active_path.write_text("other")
    assert load_latest_terms() == [("poison",)] and "cannot be read" in caplog.text
    assert BannedLists(term_file.versions()).report_unloadable() == [3]


def test_long_version_history_is_reported_and_compared_without_truncation(spark):
    def build_history(unloadable_versions: set[int]) -> BannedLists:
        versions = [
            (n, at(hours=n), None if n in unloadable_versions else b"x")
            for n in range(1, 301)
        ]
        return BannedLists(create_df(spark, SCHEMAS["banned_lists"], versions))

    banned_lists = build_history({5, 290})
    assert banned_lists.report_unloadable() == [5, 290]
    assert banned_lists.is_same_as(
        build_history({5, 290})
    ) and not banned_lists.is_same_as(build_history({6, 290}))
    timestamps_df = create_df(
        spark, "time timestamp", [(at(hours=n),) for n in (-99, 0, 5, 24, 9_999)]
    )
    assert_rows_equal(
        banned_lists.with_version(timestamps_df, "time").drop("time"),
        zip([None, None, 4, 24, 300]),
    )


def test_list_version_does_not_apply_to_earlier_records(
    spark, folder, topics, settings
):
    raw = topics.topic("raw")
    products = topics.topic("products")
    versions_table = AppendTable(folder / "versions", SCHEMAS["banned_lists"])
    live_settings = replace(settings, interval="0 seconds")
    query = start_reloading_screening(
        raw.stream(), products, versions_table.read, live_settings
    )
    with stopping(query):
        raw.append(make_product_records(spark, 0))
        query.processAllAvailable()
        new_versions = [(1, at(hours=1), b"rifle"), (2, at(hours=2), b"poison")]
        versions_table.append(create_df(spark, versions_table.schema, new_versions))
        raw.append(make_product_records(spark, 1).union(make_product_records(spark, 2)))
        query.processAllAvailable()
    accepted_df = products.read().select("offset_no", number_header("version_no"))
    assert_rows_equal(accepted_df, [(0, None), (1, None), (3, 1), (4, 2)])


@pytest.mark.parametrize(
    "name",
    [
        "catalog_upsert_stream",
        "product_screen_reload",
        "screen_recheck",
        "screen_field_audit",
    ],
)
def test_results_do_not_depend_on_size_limits(spark, data_dirs, monkeypatch, name):
    data_dir = data_dirs["awkward"]
    versions_df = read_table(spark, data_dir, "banned_lists")
    banned_lists = BannedLists(versions_df, max_shipped_chars=0, max_inline_versions=0)
    monkeypatch.setattr(workspace.Workspace, "banned", banned_lists)
    assert_rows_equal(
        get_all_queries()[name](spark, data_dir),
        rows(run_sql(data_dir, load_definition(name))),
    )


def test_mask_terms_handles_overlaps_and_special_characters(spark):
    cases = [
        ("a rifles b", ["fles", "rifle"], "a        b"),
        ("aaab", ["aa"], "   b"),
        ("x.*\\E(y", [".*\\E("], "x     y"),
        ("a\U0001f6d2\U0001f6d2bc", ["\U0001f6d2\U0001f6d2b"], "a   c"),
        ("clean", [], "clean"),
        (None, ["a"], None),
    ]
    input_df = create_df(
        spark, "text string, terms array<string>, blanked string", cases
    )
    masked_df = input_df.withColumn("blanked", mask_terms(col("text"), col("terms")))
    assert_rows_equal(masked_df, cases)
