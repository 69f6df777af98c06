"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemart.sources.warehouse import Warehouse
from placemart.tables import RAW_REVIEWS, Table


class InputTables:
    """A directory of input tables. Pass ``path`` to Spark, or read ``tables[name]`` as a list of dicts."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2026-04-01 00:00 UTC."""
    return datetime(2026, 4, 1, tzinfo=UTC) + timedelta(days=offset)


def make_raw_row(
    payload, kind="reviews", fetched=0.0, loaded=None, run="1", uri="gs://b/o.json"
) -> dict:
    """Build a raw table row, serializing the payload as JSON unless it is a string or None."""
    return {
        "source_run_id": run,
        "raw_object_uri": uri,
        "raw_payload": (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload)
        ),
        "source_system": "scrape_api",
        "extracted_at": day(fetched),
        "loaded_at": day(fetched if loaded is None else loaded),
        "payload_sha256": "",
        "dataset_kind": kind,
    }


def make_ranking_row(
    review_ids: Iterable[str], fetched: float, facility_id="f", loaded=None
) -> dict:
    """Build a raw search response row that lists the given reviews."""
    payload = {
        "request": {"facility_id": facility_id},
        "response": [{"id": review_id} for review_id in review_ids],
    }
    return make_raw_row(payload, "serp_relevance", fetched, loaded)


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, RAW_REVIEWS.schema, rows)


def append_raw_rows(warehouse: Warehouse, table: Table, rows: Iterable[dict]) -> None:
    warehouse.append(
        table, create_df(warehouse.spark, f"{table.schema}, {table.bookkeeping}", rows)
    )


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def write_tables(folder: Path, tables: dict[Table, Iterable[dict | tuple]]) -> str:
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table.schema, rows), folder / f"{table.name}.parquet"
        )
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.select(*(columns or df.columns)))
        ),
        key=repr,
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(
            _normalize_for_comparison(row)
            for row in (collect_dicts(rows) if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:2]}\nmissing: {missing[:2]}"


def assert_matches(actual: pa.Table, expected: Iterable[dict]) -> None:
    """Assert that ``actual`` is non-empty and matches the expected rows, which may have extra fields or omit nulls."""
    assert actual.num_rows > 0
    assert_same_rows(
        actual.to_pylist(),
        [{name: row.get(name) for name in actual.column_names} for row in expected],
    )


def read_json_lines(folder: str) -> list:
    """Read the records from a directory of JSON Lines part files, in file order."""
    return [
        json.loads(line)
        for path in sorted(Path(folder).glob("part-*"))
        for line in path.read_bytes().splitlines()
    ]


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def stop_before_writing(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Simulate a job failure by raising InterruptedError just before a write to ``table``."""

    def inject_failure(write):
        def write_or_raise(target, *args):
            if target == table:
                raise InterruptedError(f"stopped before {table.name}")
            return write(target, *args)

        return write_or_raise

    with mock.patch.multiple(
        warehouse,
        _write=inject_failure(warehouse._write),
        change=inject_failure(warehouse.change),
    ):
        yield


def read_all_written_rows(warehouse: Warehouse, table: Table) -> list[dict]:
    """Read the rows from every data file written for a table, including superseded files."""
    files = sorted(Path(warehouse.path, table.name).rglob("*.parquet"))
    return [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]


def _normalize_for_comparison(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_for_comparison(field_value))
            for name, field_value in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_for_comparison, value))
    if isinstance(value, datetime):
        return (
            (value.astimezone(UTC) if value.tzinfo else value)
            .replace(tzinfo=None)
            .isoformat()
        )
    return float(f"{value:.9g}") if isinstance(value, float) else value
