"""Shared CLI options, each defined next to the helper that reads it."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstream.monitoring.alerts import ANNOTATIONS, COMPARISONS, AlertRule
from tillstream.screening.lists import TermFile
from tillstream.sources.kafka import KafkaCluster
from tillstream.sources.storage import Location, get_checkpoint_folder, write_table
from tillstream.sources.tables import SCHEMAS, create_empty_df
from tillstream.sources.topics import ParquetTopicStore, TopicStore
from tillstream.streaming.runner import StreamSettings, get_max_batch_bytes
from tillstream.streaming.screening import VersionReader

KAFKA_PREFIX = "kafka://"
_STORE_HELP = f"a folder of stored topics, or {KAFKA_PREFIX}host:port[,host:port...]"

Command = Callable[[SparkSession, Namespace], None]
Options = Callable[[ArgumentParser], None]


class Commands:
    """Subcommand registry for a parser. Each handler's docstring is used as its help text."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(
            dest="command", required=True, metavar="command"
        )

    def add(self, name: str, handler: Command, *options: Options) -> ArgumentParser:
        help_text = inspect.getdoc(handler)
        parser = self._parsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=handler)
        for add_options in options:
            add_options(parser)
        return parser


def read_properties(path: str | None) -> dict[str, str]:
    """Parse a ``key=value`` properties file, used to keep secrets off the command line."""
    lines = Path(path).read_text(encoding="utf-8").splitlines() if path else []
    entries = (
        line.partition("=") for line in lines if not line.lstrip().startswith("#")
    )
    return {
        key.strip(): value.strip() for key, separator, value in entries if separator
    }


def _create_store(
    spark: SparkSession,
    address: str,
    client_config: str | None,
    max_batch: int | None = None,
) -> TopicStore:
    if not address.startswith(KAFKA_PREFIX):
        max_batch_bytes = get_max_batch_bytes(spark) if max_batch is None else max_batch
        return ParquetTopicStore(Location(spark, address), max_batch_bytes)
    bootstrap_servers = address.removeprefix(KAFKA_PREFIX)
    return KafkaCluster(
        spark, bootstrap_servers, read_properties(client_config), max_batch
    )


def topic_options(parser: ArgumentParser) -> None:
    parser.add_argument("--topics", required=True, help=_STORE_HELP)
    parser.add_argument(
        "--client-config", help="a file of Kafka client properties (TLS, SASL)"
    )
    parser.add_argument(
        "--max-batch",
        type=int,
        help="the most a stream reads at once: bytes (default: 128 MB per core), or records on "
        "Kafka; 0 for no limit",
    )


def create_topic_store(spark: SparkSession, args: Namespace) -> TopicStore:
    return _create_store(spark, args.topics, args.client_config, args.max_batch)


def standby_options(parser: ArgumentParser) -> None:
    parser.add_argument("--standby", required=True, help=_STORE_HELP)
    parser.add_argument(
        "--standby-client-config", help="Kafka client properties of the standby"
    )


def create_standby_store(spark: SparkSession, args: Namespace) -> TopicStore:
    return _create_store(spark, args.standby, args.standby_client_config)


def stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints", help="restart state (default: spark.checkpoint.dir)"
    )
    parser.add_argument("--interval", default="0 seconds", help="time between batches")
    parser.add_argument(
        "--once", action="store_true", help="work off what is there, then end"
    )
    parser.add_argument(
        "--state-partitions", type=int, help="fixed at a job's first start"
    )
    parser.add_argument(
        "--replay-days",
        type=float,
        help="how long a replay is recognised (default: for good)",
    )


def build_stream_settings(spark: SparkSession, args: Namespace) -> StreamSettings:
    checkpoint_dir = (
        Location(spark, args.checkpoints)
        if args.checkpoints
        else get_checkpoint_folder(spark)
    )
    trigger_interval = None if args.once else args.interval
    dedup_window = timedelta(days=args.replay_days) if args.replay_days else None
    return StreamSettings(
        checkpoint_dir, trigger_interval, args.state_partitions, dedup_window
    )


def list_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--term-file", help="a text file with one banned term per line"
    )
    source_group.add_argument(
        "--list-table", help="a table of the saved versions of that file"
    )


def create_version_reader(spark: SparkSession, args: Namespace) -> VersionReader:
    schema = SCHEMAS["banned_lists"]
    if args.term_file:
        archive_dir = (
            build_stream_settings(spark, args).checkpoints / "term_file_versions"
        )
        return TermFile(Location(spark, args.term_file), archive_dir).versions
    if args.list_table:
        return lambda: spark.read.schema(schema).parquet(args.list_table)
    return lambda: create_empty_df(spark, schema)


def rule_options(parser: ArgumentParser) -> None:
    defaults = AlertRule()
    parser.add_argument("--alert-name", default=defaults.name)
    for name in ("job", "metric", *ANNOTATIONS):
        parser.add_argument(f"--{name}", default=getattr(defaults, name))
    parser.add_argument(
        "--other-jobs", action="store_true", help="watch all jobs but --job"
    )
    parser.add_argument(
        "--comparison", choices=COMPARISONS, default=defaults.comparison
    )
    parser.add_argument("--threshold", type=float, default=defaults.threshold)
    parser.add_argument(
        "--hold-seconds", type=float, default=defaults.hold.total_seconds()
    )
    parser.add_argument(
        "--repeat-seconds", type=float, default=defaults.repeat.total_seconds()
    )


def build_alert_rule(args: Namespace, **overrides: object) -> AlertRule:
    """Build an alert rule from CLI options; ``overrides`` keys are snake_case option names."""
    if unknown_keys := overrides.keys() - vars(args).keys():
        raise ValueError(f"a rule has no {sorted(unknown_keys)}")
    config = vars(args) | overrides
    durations = {
        name: timedelta(seconds=config[f"{name}_seconds"])
        for name in ("hold", "repeat")
    }
    fields = ("job", "other_jobs", "metric", "comparison", "threshold", *ANNOTATIONS)
    return AlertRule(
        config["alert_name"], **durations, **{name: config[name] for name in fields}
    )


def index_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--indexes", required=True, help="the folder of the document indexes"
    )


def table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="the folder of the stored table")


def output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise, print this many rows"
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_table(df, Location(df.sparkSession, args.output))
    else:
        df.show(args.show, truncate=False)
