"""Command-line interface with one subcommand per job, for schedulers or ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from depotflow.cli.commands import COMMANDS
from depotflow.session import create_job_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "depotflow", description="Warehouse-logistics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("depotflow").setLevel(logging.INFO)
    COMMANDS[args.command].run(
        spark or create_job_session(f"depotflow {args.command}"), args
    )
