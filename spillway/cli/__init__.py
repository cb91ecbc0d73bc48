"""Command-line interface with one subcommand per job.

Every option can also be set as an environment variable, e.g. `SPILLWAY_FILES_PER_BATCH` for `--files-per-batch`.
A log address is either `kafka://host:port` or a directory.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spillway.cli import changes, clicks, gateway, results
from spillway.cli.options import Command, Job, add_option
from spillway.scratch import clear_scratch
from spillway.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spillway", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    members = (
        member
        for module in (gateway, clicks, changes, results)
        for member in vars(module).values()
    )
    for handler, option_names in (
        member for member in members if isinstance(member, Command)
    ):
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in option_names:
            add_option(subparser, name)
    subparsers.add_parser("list-queries", help=results.list_queries.__doc__)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session unless `spark` is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list-queries":
        results.list_queries()
    elif spark:
        options.run(Job(spark, options))
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("spillway").setLevel(logging.INFO)
        with build_session(f"spillway {options.command}") as spark:
            try:
                options.run(Job(spark, options))
            finally:
                clear_scratch(spark)
