"""The `paysieve` CLI: one subcommand per job, configured entirely through arguments."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from paysieve import __version__
from paysieve.cli import batch, services
from paysieve.session import build_session

COMMANDS = (*services.COMMANDS, *batch.COMMANDS)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="paysieve",
        description="Screen payments on Spark.",
        epilog="A TOPIC is either kafka://host:port/name or a folder of Parquet messages.",
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.run.__doc__
        )
        subparser.set_defaults(command=command)
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Exceptions propagate so the process exits with a non-zero status."""
    settings = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    settings.command.run(build_session(f"paysieve {settings.command.name}"), settings)
