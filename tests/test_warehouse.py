"""Tests for warehouse tables, versioning, and CSV and JSON exports."""

import csv
import glob
import itertools
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error
from placemart.session import run_in_parallel, settings
from placemart.sources.outputs import (
    get_current_output_path,
    export_csv,
    read_csv_export,
    list_superseded_outputs,
    write_json,
)
from placemart.sources.versions import VersionedFolder
from placemart.sources.warehouse import Batch, Warehouse
from placemart.tables import (
    FACT_REVIEWS,
    RAW_REVIEWS,
    RAW_SERP_RESPONSES,
    Partition,
    Table,
)
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    read_json_lines,
    collect_sorted_tuples,
)

NOTES = Table(
    "notes",
    "name string, review_date date",
    Partition.REVIEW_DATE,
    cluster_by=("name",),
)
MONDAY = date(2026, 4, 6)
TUESDAY = date(2026, 4, 7)


def create_notes_df(spark, *rows):
    return create_df(spark, NOTES.schema, rows)


def read_csv_shards(pattern):
    for shard in glob.glob(pattern):
        with open(shard, encoding="utf-8", newline="") as csv_file:
            yield from csv.DictReader(csv_file, strict=True)


def with_failing_column(df, column):
    return df.withColumn(column, raise_error("made to fail").cast("string"))


@pytest.mark.parametrize("name", ["", "a.b", "../up", "a b", "1st", "x;drop", "ok\n"])
def test_database_must_be_a_plain_identifier(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain identifier"):
        Warehouse(spark, str(tmp_path), name)


def test_create_preserves_existing_tables(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(NOTES)
    warehouse.replace(NOTES, create_notes_df(spark, ("a", MONDAY)))
    warehouse.create(NOTES, FACT_REVIEWS)
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [("a", MONDAY)]
    assert (
        warehouse.read(FACT_REVIEWS).dtypes
        == create_df(spark, FACT_REVIEWS.schema, []).dtypes
    )


def test_files_are_partitioned_and_sorted(spark, warehouse):
    warehouse.replace(
        NOTES,
        create_notes_df(
            spark, ("c", MONDAY), ("a", MONDAY), ("z", None), ("b", MONDAY)
        ),
    )
    (monday_file,) = Path(warehouse.path).glob(
        f"notes/*/review_date={MONDAY}/*.parquet"
    )
    assert pq.ParquetFile(monday_file).read()["name"].to_pylist() == ["a", "b", "c"]
    assert collect_sorted_tuples(warehouse.read_stored(NOTES, {None})) == [("z", None)]


def test_fact_partition_files_have_disjoint_key_ranges(spark, warehouse):
    rows = [
        {
            "facility_id": f"f{n * 7919 % 500}",
            "review_id": str(n),
            "review_date": MONDAY,
        }
        for n in range(4000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.replace(
            FACT_REVIEWS,
            create_df(
                spark, f"{FACT_REVIEWS.schema}, {FACT_REVIEWS.bookkeeping}", rows
            ),
        )
    rows_by_file = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(warehouse.path).rglob("*.parquet")
    ]
    keys = [
        key
        for file_keys in sorted(
            [(row["facility_id"], row["review_id"]) for row in file_rows]
            for file_rows in rows_by_file
        )
        for key in file_keys
    ]
    assert len(rows_by_file) > 4 and len(keys) == 4000 and keys == sorted(keys)


def test_named_batch_append_is_idempotent(spark, warehouse):
    for batch in (
        Batch("feed", 0),
        Batch("feed", 1),
        Batch("feed", 1),
        Batch("feed", 0),
        Batch("other", 0),
        None,
    ):
        warehouse.append(NOTES, create_notes_df(spark, ("a", MONDAY)), batch)
    assert warehouse.read(NOTES).count() == 4


def test_concurrent_appends_and_compaction_preserve_all_rows(spark, warehouse):
    run_in_parallel(
        spark,
        *(
            lambda name=name: warehouse.append(
                NOTES, create_notes_df(spark, (name, MONDAY))
            )
            for name in "abcd"
        ),
    )
    warehouse.repack(NOTES)
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [
        (name, MONDAY) for name in "abcd"
    ]
    assert len(warehouse.version(NOTES).folders) == 1


def test_replace_partitions_overwrites_only_target_partitions(spark, warehouse):
    warehouse.replace(
        NOTES, create_notes_df(spark, ("a", MONDAY), ("b", TUESDAY), ("c", None))
    )
    before_df = warehouse.read(NOTES)
    warehouse.replace_partitions(
        NOTES, create_notes_df(spark, ("d", TUESDAY)), {str(TUESDAY), None}
    )
    after_df = warehouse.read(NOTES)
    assert collect_sorted_tuples(after_df) == [("a", MONDAY), ("d", TUESDAY)]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
    assert before_df.count() == 3
    assert len(warehouse.unused_folders(NOTES)) == 2


def test_publish_rejects_stale_base_version(spark, tmp_path):
    versioned_folder = VersionedFolder(spark, str(tmp_path))
    base_version = versioned_folder.current()
    versioned_folder.publish(base_version, folders=["first"])
    with pytest.raises(FileExistsError):
        versioned_folder.publish(base_version, folders=["second"])
    assert versioned_folder.current().folders == ["first"]


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    alphabet = ',"\\\r\n \t#a\x00😀\N{ZERO WIDTH NO-BREAK SPACE}'
    texts = [
        None,
        "x" * 100_000,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product(alphabet, repeat=length)
        ),
    ]
    reviews_df = create_df(
        spark,
        FACT_REVIEWS.schema,
        [
            (text, "007", n, text, MONDAY, day(1 / 7), None)
            for n, text in enumerate(texts)
        ],
    )
    pattern = export_csv(
        reviews_df.repartition(3), FACT_REVIEWS.name, f"{tmp_path}/reviews.csv"
    )
    assert_same_rows(
        read_csv_export(spark, FACT_REVIEWS.name, f"{tmp_path}/reviews.csv"), reviews_df
    )

    text_by_rating = {
        int(row["rating"]): row["review_text"] for row in read_csv_shards(pattern)
    }
    assert text_by_rating == {n: text or "" for n, text in enumerate(texts)}


def test_csv_export_matches_pattern_and_is_isolated_from_other_exports(spark, tmp_path):
    destination = f"{tmp_path}/reviews [a]-*.CSV"
    reviews_df = create_df(spark, FACT_REVIEWS.schema, [("a",), ("b",)]).repartition(2)
    (tmp_path / "reviews.CSV").write_text("a neighbour")
    with pytest.raises(Exception, match="made to fail"):
        export_csv(
            with_failing_column(reviews_df, "review_id"), FACT_REVIEWS.name, destination
        )
    assert export_csv(reviews_df, FACT_REVIEWS.name, destination) == destination
    with pytest.raises(FileExistsError, match="earlier export"):
        export_csv(reviews_df.limit(1), FACT_REVIEWS.name, destination)
    assert collect_sorted_tuples(
        read_csv_export(spark, FACT_REVIEWS.name, destination), "review_id"
    ) == [("a",), ("b",)]
    records = list(read_csv_shards(destination.replace("[", "[[]")))
    assert (
        sorted(row["review_id"] for row in records) == ["a", "b"]
        and list(records[0]) == FACT_REVIEWS.columns
    )
    assert (tmp_path / "reviews.CSV").read_text() == "a neighbour"


def test_write_json_replaces_previous_report_only_on_success(spark, tmp_path):
    destination = f"{tmp_path}/report"
    with pytest.raises(FileNotFoundError):
        get_current_output_path(spark, destination)
    for name in ("first", "second"):
        write_json(create_notes_df(spark, (name,)), destination)
    with pytest.raises(Exception, match="made to fail"):
        write_json(
            with_failing_column(
                create_notes_df(spark, ("third",)).repartition(2), "name"
            ),
            destination,
        )
    assert read_json_lines(get_current_output_path(spark, destination)) == [
        {"name": "second"}
    ]
    assert list_superseded_outputs(spark, destination)[0].startswith(
        f"{destination}/write=v1-"
    )


@pytest.mark.parametrize(
    ("table", "file"), [("raw_reviews", "a.csv"), ("fact_reviews", "a.json")]
)
def test_export_rejects_non_mart_tables_and_non_csv_paths(spark, tmp_path, table, file):
    with pytest.raises(ValueError):
        export_csv(
            create_df(spark, FACT_REVIEWS.schema, []), table, f"{tmp_path}/{file}"
        )
