"""What the groups of commands share."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from placemart.session import build_session
from placemart.sources.warehouse import Warehouse

log = logging.getLogger("placemart")


class CommandRegistry:
    """Adds subcommands to a parser. A command's help is the docstring of the function that runs it."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="command")

    def add(self, name: str, run: Callable[[Namespace], None]) -> ArgumentParser:
        """A command that needs no warehouse."""
        command = self._parsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    def add_job(self, name: str, run: Callable[[Namespace], None]) -> ArgumentParser:
        """A command that works on a warehouse."""
        command = self.add(name, run)
        command.add_argument(
            "--root", required=True, help="the folder that holds the warehouse"
        )
        command.add_argument("--database", default="reviews")
        return command


def session() -> SparkSession:
    """The running session, or a new one."""
    return SparkSession.getActiveSession() or build_session()


def open_warehouse(options: Namespace) -> Warehouse:
    """The warehouse that a job's options name."""
    return Warehouse(session(), options.root, options.database)
