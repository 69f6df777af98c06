"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placemart.queries import (
    exports,
    fetches,
    identity,
    incremental,
    ingest,
    intake,
    learning,
    migration,
    monitoring,
    relevance,
    reports,
    streams,
    tickets,
    transform,
)

_MODULES = (
    tickets,
    intake,
    fetches,
    ingest,
    transform,
    incremental,
    streams,
    relevance,
    exports,
    migration,
    monitoring,
    reports,
    identity,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
