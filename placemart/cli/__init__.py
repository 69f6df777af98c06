"""Run a warehouse job, a paid fetch or a query from the command line."""

import argparse
import logging
from collections.abc import Sequence

from placemart.cli import fetching, queries, warehouse
from placemart.cli.common import CommandRegistry, log
from placemart.plans.gates import QualityGateError


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if a quality gate fails, or 2 for an invalid parameter or missing table."""
    parser = argparse.ArgumentParser("placemart", description=__doc__)
    commands = CommandRegistry(parser)
    for group in (queries, fetching, warehouse):
        group.register(commands)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except (QualityGateError, ValueError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1 if isinstance(error, QualityGateError) else 2
    return 0
