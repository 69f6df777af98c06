"""Parse manually maintained CSV facility lists and select the record range for each intake run."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    array_repeat,
    col,
    concat,
    exists,
    expr,
    flatten,
    lit,
    lower,
    reverse,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from placemart.functions.csv_text import csv_cells, parse_csv_header, split_csv_records
from placemart.functions.rules import nested_literal
from placemart.functions.text import empty_to_null, strip, strip_bom
from placemart.operators.relational import (
    skew_safe_join,
    prefilter_by_keys,
    with_column_evaluated_once,
)
from placemart.session import materialize_as_table
from placemart.tables import INTAKE_RUNS

DEFAULT_SKIP_COLUMN = "web"

# Runs are joined to records in blocks of this size, so a short range is never joined to all of a long list.
BLOCK_SIZE = 64

_MAX_ROW_NO = 2**63 - 1


def open_lists(files: DataFrame) -> DataFrame:
    """Split each CSV file into its ``header`` (null if missing) and unparsed data ``records`` in file order."""
    text = col("text")
    contents = struct(
        parse_csv_header(text).alias("header"), split_csv_records(text).alias("records")
    )
    split_files = with_column_evaluated_once(
        files.withColumn("text", strip_bom(col("csv_text"))), "file", contents
    )
    return split_files.selectExpr(
        "csv_path",
        "file.header",
        "if(file.header IS NULL, array(), slice(file.records, 2, size(file.records))) AS records",
    )


def open_referenced_lists(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Apply ``open_lists`` to the files referenced by ``runs`` and materialize the result for reuse."""
    return materialize_as_table(
        open_lists(prefilter_by_keys(files, runs, ["csv_path"]))
    )


def record_cells(record: Column) -> Column:
    """Parse a record into cells, truncated or padded with empty strings to the length of ``header``."""
    column_count = size("header")
    return F.slice(
        concat(csv_cells(record), array_repeat(lit(""), column_count)), 1, column_count
    )


def explode_list_records(lists: DataFrame) -> DataFrame:
    """Explode the output of ``open_lists`` into one row per record, with a 1-based ``row_no`` per file."""
    exploded = lists.selectExpr(
        "csv_path", "header", "posexplode(records) AS (position, record)"
    )
    return exploded.select(
        "csv_path",
        expr("position + 1L AS row_no"),
        "header",
        record_cells(col("record")).alias("cells"),
    )


def create_run_per_list(
    files: DataFrame, label: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Create one ``intake_runs`` row per list, with shared parameters and an id hashed from the label and path."""
    overrides = {
        "run_id": shiftrightunsigned(xxhash64(lit(label), "csv_path"), 1),
        "csv_path": col("csv_path"),
    }
    values = {
        name: lit(parameters.get(name)) for name in INTAKE_RUNS.columns
    } | overrides
    return files.select(
        *(
            values[name].cast(dtype).alias(name)
            for name, dtype in INTAKE_RUNS.stored_fields.items()
        )
    )


def with_ranges(
    runs: DataFrame, lists: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Add each run's record range, along with its list's ``header``, ``total_rows`` and ``extra_columns``.

    ``start_from_batch`` takes precedence over ``start_row``. ``selected_rows`` counts the records
    from ``first_row`` to ``last_row``; it is 0 unless ``valid_range`` is true and the list exists.
    """
    list_columns = {"total_rows": size("records").cast("bigint"), **extra_columns}
    joined = skew_safe_join(
        runs, lists.withColumns(list_columns).drop("records"), ["csv_path"]
    )
    batch_start = f"coalesce(try_add(try_multiply(start_from_batch - 1, rows_per_batch), 1), {_MAX_ROW_NO})"
    derived_columns = {
        "skip_column": f"coalesce(skip_column, '{DEFAULT_SKIP_COLUMN}')",
        "valid_range": """coalesce(start_from_batch, start_row, 1) >= 1 AND coalesce(row_limit, 1) >= 1
            AND (start_from_batch IS NULL OR coalesce(rows_per_batch, 0) >= 1)""",
        "first_row": f"""CASE WHEN NOT valid_range THEN {_MAX_ROW_NO}
            WHEN start_from_batch IS NOT NULL THEN {batch_start} ELSE coalesce(start_row, 1) END""",
        "last_row": "least(coalesce(total_rows, 0), if(valid_range, try_add(first_row - 1, row_limit), 0))",
        "selected_rows": "greatest(last_row - first_row + 1, 0)",
    }
    for name, expression in derived_columns.items():
        joined = joined.withColumn(name, expr(expression))
    return joined


def select_records(
    ranged_runs: DataFrame, lists: DataFrame, **column_aliases: Sequence[str]
) -> DataFrame:
    """Return one row per ``with_ranges`` run and record in its range, with ``cells`` and ``skipped``.

    ``column_aliases`` maps additional output columns to candidate header names. The names are
    resolved to positions once per block rather than once per record.
    """
    header_names = {
        column: nested_literal(candidates)
        for column, candidates in column_aliases.items()
    }
    header_names["skip_value"] = array("skip_column")
    records = (
        _select_blocks(ranged_runs, lists)
        .withColumns(
            {
                column: _resolve_column_positions(candidates)
                for column, candidates in header_names.items()
            }
        )
        .selectExpr("*", "posexplode(records) AS (position, record)")
        .withColumn("row_no", expr(f"block * {BLOCK_SIZE} + position + 1"))
        .filter("row_no BETWEEN first_row AND last_row")
    )
    parsed = with_column_evaluated_once(records, "cells", record_cells(col("record")))
    extracted = parsed.withColumns(
        {column: _first_non_empty_cell(column) for column in header_names}
    )
    return extracted.withColumn(
        "skipped", expr("skip_column != '' AND skip_value IS NULL")
    ).drop("records", "record")


def header_has(name: Column) -> Column:
    """Check whether ``header`` contains the column name, ignoring case."""
    return exists("header", lambda column: lower(column) == lower(name))


def _select_blocks(ranged_runs: DataFrame, lists: DataFrame) -> DataFrame:
    """Join each run to every ``block`` of ``records`` that overlaps its range.

    A few runs can fan out to millions of records from one list, which Spark cannot estimate. The
    result is therefore rebalanced by run and block before the records are parsed.
    """
    block_range = (
        f"sequence((first_row - 1) div {BLOCK_SIZE}, (last_row - 1) div {BLOCK_SIZE})"
    )
    run_blocks = ranged_runs.filter("selected_rows > 0").selectExpr(
        "*", f"explode({block_range}) AS block"
    )
    list_blocks = lists.selectExpr(
        "csv_path",
        f"""inline_outer(transform(sequence(0L, size(records) div {BLOCK_SIZE}),
            n -> struct(n AS block, slice(records, n * {BLOCK_SIZE} + 1, {BLOCK_SIZE}) AS records)))""",
    )
    return skew_safe_join(run_blocks, list_blocks, ["csv_path", "block"], "inner").hint(
        "rebalance", "run_id", "block"
    )


def _resolve_column_positions(names: Column) -> Column:
    """Return the header positions of each name's last exact match, then its last case-insensitive match.

    Positions are 1-based from the end of the header. Position 0 means no match and is dropped.
    """
    reversed_header = reverse("header")
    reversed_lower = expr("transform(reverse(header), name -> lower(name))")
    positions = transform(
        names,
        lambda name: array(
            array_position(reversed_header, name),
            array_position(reversed_lower, lower(name)),
        ),
    )
    return array_distinct(array_remove(flatten(positions), 0))


def _first_non_empty_cell(positions_col: str) -> Column:
    """Return the first non-empty cell at the given positions, trimmed, or null if that cell is only whitespace."""
    cells = f"transform({positions_col}, position -> element_at(cells, -CAST(position AS int)))"
    return empty_to_null(strip(expr(f"get(array_remove({cells}, ''), 0)")))
