"""Shared Spark session and input table fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placemart.session import build_session
from placemart.sources.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large, fractional-hour UTC offset to expose time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium(data_root) -> InputTables:
    return InputTables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty(data_root, tmp_path_factory) -> InputTables:
    """Return the smallest dataset with hand-written edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("dirty")
    for name, rows in EDGE_CASE_ROWS.items():
        base = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([base, pa.Table.from_pylist(rows, base.schema)]),
            data_dir / f"{name}.parquet",
        )
    return InputTables(data_dir)


@pytest.fixture(scope="session")
def empty(data_root, tmp_path_factory) -> InputTables:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in EDGE_CASE_ROWS:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return InputTables(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run each selected ``query`` in the test module against its ``tables`` and yield futures keyed by query.

    Queries run concurrently because Spark scheduling overhead dominates on small tables.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(
            lambda query_fn: query_fn(spark, tables.path).toArrow(), query
        )
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), facility_shards=4)
