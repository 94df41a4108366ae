"""End-to-end CLI tests that run commands on sample products and orders and check their output."""

from __future__ import annotations

import json
import os
import shlex
import signal
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows_equal, at, create_df, record
from tillstream.cli import main
from tillstream.cli.options import read_properties
from tillstream.orders.totals import parse_total_messages
from tillstream.sources.tables import RECORD_SCHEMA, SCHEMAS
from tillstream.sources.topics import decode_key_and_value
from tillstream.streaming.catalog import read_enriched_orders
from tillstream.streaming.runner import StreamSettings, run_jobs, stop_requests

TOPIC_ARGS = "--topics {0}/topics"
RUN_ONCE_ARGS = "--checkpoints {0}/checkpoints --once --state-partitions 2"
TERM_FILE_ARGS = "--term-file {0}/terms.txt"

# Synthetic products. The last line is deliberately truncated.
PRODUCT_FILE = """\
{"id": "a1", "name": "Чайник стальной", "category": "Kitchen", "price": 20}
{"id": "a2", "name": "Чайник охотника", "category": "Rifles", "price": 900}
{"id": "a3", "name": "Кружка", "category": "Kitchen", "price": 4.5}
{"id": "a4", "name":
"""


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "products.json").write_text(PRODUCT_FILE, encoding="utf-8")
    (tmp_path / "terms.txt").write_text("rifle\n", encoding="utf-8")
    return lambda *args: main(shlex.split(" ".join(args).format(tmp_path)))


@pytest.fixture
def output(spark, run, tmp_path):
    def run_and_read(*args: str):
        output_path = str(tmp_path / uuid.uuid4().hex)
        run(*args, "--output", output_path)
        return spark.read.parquet(output_path)

    return run_and_read


def write_raw(spark, tmp_path, table: str, data: list[tuple]) -> None:
    create_df(spark, SCHEMAS[table], data).write.parquet(str(tmp_path / table))


def test_shop_command_is_idempotent(run, output, tmp_path):
    run("order a1 2", TOPIC_ARGS)
    run("recommend ann", TOPIC_ARGS)
    shop_args = (
        "shop --standby {0}/standby --indexes {0}/search",
        TOPIC_ARGS,
        RUN_ONCE_ARGS,
        TERM_FILE_ARGS,
    )
    for _ in range(2):
        run(*shop_args, "--catalog {0}/products.json")

    def read_topic(name: str):
        return output("topic", name, TOPIC_ARGS).select("key", "value")

    assert [read_topic(name).count() for name in ("products_raw", "products")] == [4, 3]
    assert_rows_equal(
        read_topic("order_stats"), [("a1", '{"productId":"a1","totalQuantity":2}')]
    )
    request = '{"user":"ann","action":"recommendation_request"}'
    assert_rows_equal(read_topic("recommendations"), [(None, request)])
    assert sorted(os.listdir(tmp_path / "standby")) == ["orders", "products"]
    assert_rows_equal(
        output("search ЧАЙНИК --indexes {0}/search").select("product_id"), [("a1",)]
    )


def test_shop_rerun_ingests_only_new_files(spark, run, topics, tmp_path):
    write_raw(
        spark, tmp_path, "client_calls", [(1, at(), 7, "ann", "order", "a1", "2")]
    )
    (tmp_path / "uploads").mkdir()
    shop_args = (
        "shop --standby {0}/standby --indexes {0}/search",
        TOPIC_ARGS,
        RUN_ONCE_ARGS,
        TERM_FILE_ARGS,
    )
    for new_file, expected_count in (
        ("first.json", 4),
        (None, 4),
        ("restored.json", 8),
    ):
        if new_file:
            (tmp_path / "uploads" / new_file).write_text(PRODUCT_FILE, encoding="utf-8")
            os.utime(tmp_path / "uploads" / new_file, (0, 10**10 // expected_count))
        run(*shop_args, "--catalog {0}/uploads --calls {0}/client_calls")
        assert topics.topic("products_raw").read().count() == expected_count
        assert_rows_equal(
            parse_total_messages(topics.topic("order_stats").read()), [("a1", 2)]
        )


def test_jobs_run_as_separate_commands(run, output, topics, tmp_path):
    run("ingest {0}/products.json", TOPIC_ARGS)
    run("order a2 3", TOPIC_ARGS)
    run("screen --no-reload", TOPIC_ARGS, RUN_ONCE_ARGS, TERM_FILE_ARGS)
    run("index --indexes {0}/search", TOPIC_ARGS, RUN_ONCE_ARGS)
    run("mirror --standby {0}/standby --whitelist 'prod.*'", TOPIC_ARGS, RUN_ONCE_ARGS)
    run("totals --exact", TOPIC_ARGS, RUN_ONCE_ARGS)
    run("enrich", TOPIC_ARGS, RUN_ONCE_ARGS, TERM_FILE_ARGS)
    run("follow-topic catalog --table {0}/catalog", TOPIC_ARGS, RUN_ONCE_ARGS)
    run("follow-topic postings --table {0}/postings", TOPIC_ARGS, RUN_ONCE_ARGS)
    run("close-hours --table {0}/hours", TOPIC_ARGS, RUN_ONCE_ARGS)

    matches_df = output(
        "search 'category:kitchen -чайник' --expert --indexes {0}/search"
    )
    assert_rows_equal(matches_df.select("product_id"), [("a3",)])
    matches_df = output("search чайник --indexes {0}/search --postings {0}/postings")
    assert_rows_equal(matches_df.select("product_id"), [("a1",)])
    assert sorted(os.listdir(tmp_path / "standby")) == ["products", "products_raw"]
    assert topics.topic("order_stats").read().count() == 1
    enriched_df = read_enriched_orders(topics.topic("orders_enriched").read())
    assert_rows_equal(enriched_df.select("product_id", "status"), [("a2", "banned")])
    assert_rows_equal(
        output("show catalog --table {0}/catalog").select("product_id"),
        [("a1",), ("a3",)],
    )
    assert output("show closed-hours --table {0}/hours").isEmpty()


def test_watch_ingests_each_file_once(run, topics, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, content in {
        "first.json": "a\nb\n",
        "empty.json": "",
        "copy [2] 5%.json": "c",
    }.items():
        (tmp_path / "inbox" / name).write_text(content, encoding="utf-8")
        run("watch {0}/inbox", TOPIC_ARGS, RUN_ONCE_ARGS)
    messages_df = topics.topic("products_raw").read().select(decode_key_and_value())
    assert_rows_equal(messages_df, [(None, "a"), (None, "b"), (None, "c")])


def test_backlog_processing_respects_max_batch(run, topics):
    for _ in range(3):
        run("order a1 2", TOPIC_ARGS)
    run("totals --start earliest --max-batch 1", TOPIC_ARGS, RUN_ONCE_ARGS)
    snapshots_df = parse_total_messages(topics.topic("order_stats").read())
    assert_rows_equal(snapshots_df, [("a1", 2), ("a1", 4), ("a1", 6)])


def test_order_load_commands(spark, run, output, topics, tmp_path):
    order = record(0, '{"productId":"a1","quantity":2,"timestamp":0}')
    topics.topic("orders").append(create_df(spark, RECORD_SCHEMA, [order]))
    table_kinds = {
        "archive": "archive",
        "backfill": "backfill",
        "load-weeks": "weekly-totals",
    }
    for command, kind in table_kinds.items():
        table_arg = f"--table {tmp_path}/{kind}"
        run(command, table_arg, TOPIC_ARGS)
        assert output("show", kind, table_arg).count() == 1
    run("catch-up --standby {0}/standby --positions {0}/positions", TOPIC_ARGS)
    assert os.listdir(tmp_path / "standby") == ["orders"]
    run("quarantine --accepted {0}/accepted --rejected {0}/rejected", TOPIC_ARGS)
    assert spark.read.parquet(str(tmp_path / "accepted")).count() == 1


def test_terms_command_lists_terms_and_logs_missing_file(output, caplog):
    assert_rows_equal(output("terms", TERM_FILE_ARGS).select("word"), [("rifle",)])
    assert output("terms --term-file {0}/missing.txt").isEmpty()
    assert "cannot be loaded" in caplog.text


def test_notify_applies_custom_alert_rule(spark, output, tmp_path):
    samples = [
        (at(10 * n), "A", "web", "w1", "up", "", float(n == 4)) for n in range(5)
    ]
    write_raw(spark, tmp_path, "metric_samples", samples)
    rule_args = "--alert-name WebDown --job web --hold-seconds 10 --repeat-seconds 20"
    notifications_df = output("notify {0}/metric_samples", rule_args).select(
        "alertname", "status", "sent_at"
    )
    statuses = [("firing", at(10)), ("firing", at(30)), ("resolved", at(40))]
    assert_rows_equal(notifications_df, [("WebDown", *status) for status in statuses])


def test_notify_writes_multiple_rules_to_one_output(spark, output, tmp_path):
    samples = [
        (at(), "A", job, "w1", "wait", "", ms) for job, ms in (("a", 20.0), ("b", 21.0))
    ]
    write_raw(spark, tmp_path, "metric_samples", samples)
    rules = [
        {
            "alert_name": "Above",
            "comparison": ">",
            "job": "x",
            "other_jobs": True,
            "summary": "!",
        },
        {"alert_name": "Reached", "comparison": ">=", "job": "a", "severity": "info"},
    ]
    (tmp_path / "rules.json").write_text(json.dumps(rules), encoding="utf-8")
    shared_args = "--metric wait --threshold 20 --hold-seconds 0 --summary Slow"
    notifications_df = output(
        "notify {0}/metric_samples --rules {0}/rules.json", shared_args
    )
    expected = [("Above", "critical", "!"), ("Reached", "info", "Slow")]
    assert_rows_equal(
        notifications_df.select("alertname", "severity", "summary"), expected
    )


def test_validate_and_merge_commands(output):
    invalid_df = output("validate {0}/products.json")
    assert_rows_equal(invalid_df.select("line_no", "faults"), [(4, ["unreadable"])])
    for outcome in ("inserted", "unchanged"):
        merged_df = output("merge {0}/products.json --table {0}/catalog")
        assert_rows_equal(merged_df.select("outcome"), [(outcome,)] * 3)


def test_client_calls_are_published_and_sessionized(
    spark, run, output, topics, tmp_path
):
    calls = [
        (1, at(), 7, "ann", "order", "a1", "2"),
        (2, at(9), 7, "ann", "recommend", "ann", None),
    ]
    write_raw(spark, tmp_path, "client_calls", calls)
    run("submit {0}/client_calls", TOPIC_ARGS)
    run(
        "follow-calls sessions --calls {0}/client_calls --table {0}/sessions",
        RUN_ONCE_ARGS,
    )
    assert topics.names() == ["orders", "recommendations"]
    assert_rows_equal(
        output("show sessions --table {0}/sessions"), [(7, at(), at(9), 2, 0, 1, 1)]
    )


def test_monitoring_rules_are_configurable(spark, run, output, tmp_path):
    samples = [
        (at(second), "A", "sinks", "s1", "alive", "", 0.0) for second in (0, 5, 10)
    ]
    write_raw(spark, tmp_path, "metric_samples", samples)
    rule_args = "--job sinks --metric alive --hold-seconds 10"
    run(
        "alerts --samples {0}/metric_samples --table {0}/events",
        rule_args,
        RUN_ONCE_ARGS,
    )
    events_df = output("show alerts --table {0}/events")
    assert_rows_equal(events_df.select("event_at", "status"), [(at(10), "firing")])

    write_raw(spark, tmp_path, "bean_readings", [(at(), "A", "b1", "heap/old", 1.0)])
    rule_args = "--pattern '(.+)/(.+)' --name 'jvm_$1' --label 'pool=$2'"
    exported_df = output("export-metrics {0}/bean_readings", rule_args)
    assert_rows_equal(exported_df.select("metric", "pool"), [("jvm_heap", "old")])


def test_query_command_prints_result(run, data_dirs, capsys):
    run("query topic_offset_audit --data", data_dirs["sf0.001"])
    assert "longest_gap" in capsys.readouterr().out


def test_client_properties_keep_equals_signs_in_values(tmp_path):
    # The JAAS config is a dummy value for this test.
    path = tmp_path / "client.properties"
    path.write_text('# a=b\n\nsasl.jaas.config = Module user="x";\n', encoding="utf-8")
    assert read_properties(str(path)) == {"sasl.jaas.config": 'Module user="x";'}


def test_sigterm_stops_running_job(folder, topics):
    settings = StreamSettings(folder / "checkpoints", interval="1 second")
    job = settings.start(
        "idle", topics.topic("orders").stream(), lambda batch, label: None
    )
    with stop_requests() as stop:
        signal.raise_signal(signal.SIGTERM)
        run_jobs([job], stop)
    assert not job.isActive
    assert job.exception() is None


def test_job_failure_stops_other_jobs(spark, folder, topics):
    settings = StreamSettings(folder / "checkpoints", interval="1 second")
    orders_topic = topics.topic("orders")
    orders_topic.append(create_df(spark, RECORD_SCHEMA, [record(0, None)]))
    healthy_job = settings.start(
        "healthy", orders_topic.stream(), lambda batch, label: None
    )
    failing_job = settings.start(
        "failing", orders_topic.stream(), lambda batch, label: batch.select("missing")
    )
    with pytest.raises(StreamingQueryException):
        run_jobs([healthy_job, failing_job])
    assert not healthy_job.isActive
