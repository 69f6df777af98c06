"""Commands that list and run queries."""

from argparse import Namespace

from placemart.cli.common import CommandRegistry, session
from placemart.queries.catalog import QUERIES


def register(commands: CommandRegistry) -> None:
    """Register the query commands."""
    commands.add("list", _list_queries)
    query_parser = commands.add("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, show the first rows",
    )


def _list_queries(options: Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:32} {query.__doc__}")


def _run_query(options: Namespace) -> None:
    """Run one query over a folder of input tables."""
    result = QUERIES[options.name](session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
