"""Command-line interface: ``python -m tillstream <command> --help``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.cli import client, loads, reports, streams
from tillstream.cli.options import Commands
from tillstream.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = ArgumentParser(prog="tillstream")
    commands = Commands(parser)
    for module in (client, streams, loads, reports):
        module.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"tillstream {args.command}"),
        args,
    )
