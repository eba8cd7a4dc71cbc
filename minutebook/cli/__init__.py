"""Command-line interface with one subcommand per job, operating on a workspace's tables and topics."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from minutebook.cli import queries, streams, upkeep
from minutebook.cli.options import OPTIONS, get_location_overrides, present
from minutebook.session import build_session
from minutebook.sources.workspace import Workspace


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand's name and help text from its job's name and docstring."""
    parser = argparse.ArgumentParser(prog="minutebook", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for job, options in {
        **streams.COMMANDS,
        **queries.COMMANDS,
        **upkeep.COMMANDS,
    }.items():
        name = job.__name__.removesuffix("_command").replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(job=job, workspace=None, shards=None)
        for option in [*options.split(), "--now", "--no-expiry"]:
            subcommand.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("minutebook").setLevel(logging.INFO)
    spark = build_session(f"minutebook {args.command}")
    clock = None if args.no_expiry else partial(present, args)
    args.job(
        Workspace(
            spark, args.workspace, args.shards, get_location_overrides(args), clock
        ),
        args,
    )
