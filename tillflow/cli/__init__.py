"""Streaming and batch analytics for an online shop's app logs and database changes."""

import argparse
import logging
from collections.abc import Sequence

from tillflow.cli import batch, reading, streams
from tillflow.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a handler that takes ``(spark, args)``."""
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (streams, batch, reading):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    args.run(build_session(), args)
