"""Test the scan and shuffle volume of the fetch jobs. The input CSVs and recorded responses are synthetic."""

import json
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from placemart import tables
from placemart.queries import fetches
from tests.support import day, make_raw_row, collect_sorted_tuples, write_tables

REVIEWS = '[{"id":"new","fid":"f"}]'


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def shuffled_for_writes(monkeypatch) -> set[str]:
    """Record the columns shuffled in the plan of any Parquet write."""
    columns = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        columns.update(*get_shuffle_columns(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return columns


@pytest.fixture
def data_dir(tmp_path) -> str:
    reply = {"reply_id": 1, "url": "u", "recorded_at": day(2)}
    snapshot = {
        "trigger_status": 200,
        "snapshot_id": "s",
        "polls": [(9, "ready")],
        "download_status": 200,
    }
    rows = {
        tables.INTAKE_FILES: [("a.csv", "web,id\nu,f\nu,f\nunknown,g\n")],
        tables.INTAKE_RUNS: [(1, "a.csv", "reviews"), (2, "a.csv", "serp_relevance")],
        tables.SNAPSHOT_REPLIES: [reply | snapshot | {"download_body": REVIEWS}],
        tables.SERP_REPLIES: [
            reply | {"zone_name": "serp_api2", "http_status": 200, "body": REVIEWS}
        ],
        tables.RAW_REVIEWS: [make_raw_row('[{"id":"old","fid":"f"}]')],
        tables.RAW_FACILITIES: [],
        tables.RAW_SERP_RESPONSES: [],
    }
    return write_tables(tmp_path, rows)


def test_extract_run_does_not_shuffle_stored_objects_or_staged_reviews(
    spark, data_dir, shuffled_for_writes
):
    review_counts_df = fetches.fetch_runs_to_marts(spark, data_dir)
    assert collect_sorted_tuples(
        review_counts_df, "facility_id", "review_count", "new_review_count"
    ) == [("f", 2, 1)]
    assert shuffled_for_writes & {"file_bytes", "object_bytes", "raw_review_json"} == {
        "file_bytes"
    }


def test_extract_run_scans_files_once_per_table(spark, data_dir, monkeypatch):
    scan_counts = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        scan_counts[path.split("/")[-2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    fetches.fetch_runs_to_marts(spark, data_dir)
    assert [
        scan_counts[table.name]
        for table in (tables.LANDED_OBJECTS, *tables.RAW_TABLES.values())
    ] == [1, 1, 1, 1]
    # Writing the fetch log also scans the requests that received no response.
    assert scan_counts["fetch_log"] == 2


def test_identical_payloads_are_not_shuffled_once_per_request(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    outcomes_df = fetches.fetch_dataset_snapshots(session, data_dir)
    payload_shuffles = [
        columns for columns in get_shuffle_columns(outcomes_df) if "payload" in columns
    ]
    assert payload_shuffles and not any(
        "request_key" in columns for columns in payload_shuffles
    )
    payload = f'{{"snapshot_id":"s","data":{REVIEWS}}}'
    assert collect_sorted_tuples(outcomes_df, "request_key", "status", "payload") == [
        ("1-1", "ok", payload),
        ("1-2", "ok", payload),
        ("1-3", "no_reply", None),
    ]


def test_search_run_does_not_shuffle_stored_objects_or_staged_ranks(
    spark, data_dir, shuffled_for_writes
):
    ranks_df = fetches.fetch_targets_to_ranks(spark, data_dir)
    assert collect_sorted_tuples(
        ranks_df, "facility_id", "review_id", "rank_position"
    ) == [("f", "new", 1)]
    assert shuffled_for_writes & {"file_bytes", "object_bytes", "raw_rank_json"} == {
        "file_bytes"
    }
