"""Build column expressions from ordered validation checks and rule tables."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, when

OK = "ok"


def first_failure(
    *checks: tuple[str, Column], otherwise: Column | str | None = OK
) -> Column:
    """Return the label of the first failing ``(label, condition)`` check. A null condition counts as a failure."""
    (label, condition), *remaining_checks = checks
    status = when(~condition.eqNullSafe(True), label)
    for label, condition in remaining_checks:
        status = status.when(~condition.eqNullSafe(True), label)
    return status.otherwise(otherwise)


def only_if_ok(column: str) -> str:
    """Return SQL that nulls the column unless ``status`` is ``ok``, so rejected rows are never partially used."""
    return f"if(status = '{OK}', {column}, NULL) AS {column}"


def nested_literal(value: Any, data_type: str = "array<string>") -> Column:
    """Convert nested lists and dicts to a single literal, which Catalyst constant-folds during planning."""
    return from_json(lit(json.dumps(value)), data_type)
