"""Test queries end to end against Python reference implementations, on the smallest dataset plus edge-case rows."""

import json

import pytest

from placemart.queries import (
    fetches,
    relevance,
    streams,
    tickets,
    transform,
)
from placemart.queries.defaults import LOADED_AT, MERGE_CUTOFF
from placemart.session import run_in_parallel
from placemart.tables import MARTS
from tests.brute_force import fetches as plain_fetches
from tests.brute_force import intake as plain_intake
from tests.brute_force import marts, store, values
from tests.brute_force import tickets as plain_tickets
from tests.support import assert_matches, assert_same_rows, collect_dicts


def expected_manifests(tables):
    for file in store.land_files(tables["extract_files"]):
        yield file | {
            "extracted_at": file["extracted_at"].replace(tzinfo=None).isoformat() + "Z"
        }


def expected_landed_objects(tables):
    by_object = values.group_rows(
        store.land_files(tables["extract_files"]), "object_name"
    ).values()
    return [
        min(files, key=lambda file: file["source_file"]) | {"loaded_at": LOADED_AT}
        for files in by_object
    ]


def expected_reviews_after_ingest(tables):
    return marts.reviews(tables["raw_reviews"] + expected_landed_objects(tables))


def expected_handoff_objects(tables):
    for row in expected_landed_objects(tables):
        if max(map(len, row["object_name"].encode().split(b"/"))) <= 255:
            yield row | {"target_table": store.RAW_TABLE_BY_KIND[row["dataset_kind"]]}


def expected_mart_summaries(
    tables, rank_limit=float("inf"), before=LOADED_AT.replace(year=9999)
):
    def get_raw_rows(name):
        return [row for row in tables[name] if row["loaded_at"] < before]

    mart_rows = (
        marts.build_facilities(get_raw_rows("raw_facilities")),
        marts.reviews(get_raw_rows("raw_reviews")),
        marts.build_ranks(get_raw_rows("raw_serp_responses"), rank_limit),
    )
    for mart, rows in zip(MARTS.values(), map(list, mart_rows), strict=True):
        yield {
            "table_name": mart.name,
            "header": mart.columns,
            "column_names": sorted(mart.columns),
            "row_count": len(rows),
            "facility_count": len({row["facility_id"] for row in rows}),
            "latest_loaded_at": max(
                row.get("updated_at") or row["loaded_at"] for row in rows
            ),
        }


def expected_exports(tables):
    names = "dental_new", "dental_reviews", "relevance_rank_summary"
    for row, name in zip(
        expected_mart_summaries(tables, rank_limit=10), names, strict=True
    ):
        yield row | {
            "destination_uri": f"gs://raw-zone.example/exports/results/{name}-*.csv"
        }


def expected_published_marts(tables):
    base = [
        row | {"stage": "base"}
        for row in expected_mart_summaries(tables, before=MERGE_CUTOFF)
    ]
    return base + [
        row | {"stage": "current"} for row in expected_mart_summaries(tables)
    ]


def expected_reviews_after_replay(tables):
    replayed_rows = [
        row
        for row in store.resolve_replays(
            tables["replay_requests"], tables["bucket_objects"]
        )
        if row["status"] == "ok"
    ]
    previous_by_key = {
        (row["facility_id"], row["review_id"]): row
        for row in marts.reviews(tables["raw_reviews"])
    }
    for row in marts.reviews(tables["raw_reviews"] + replayed_rows):
        previous = previous_by_key.get((row["facility_id"], row["review_id"]), {})
        changed = any(
            previous.get(name) != row[name]
            for name in ("rating", "review_text", "review_date", "extracted_at")
        )
        reloaded = previous.get("loaded_at") != row["loaded_at"]
        yield row | {
            "effect": values.resolve_status(
                new=not previous, changed=changed, reloaded=reloaded, same=True
            )
        }


def expected_unloaded_rows(tables):
    loaded_keys = {
        (name, row["raw_object_uri"])
        for name in store.RAW_TABLE_BY_KIND.values()
        for row in tables[name]
    }
    return [
        row
        for row in store.load_raw_rows(tables["bucket_objects"])
        if (row["target_table"], row["raw_object_uri"]) not in loaded_keys
    ]


def make_items_reference(*workflow_types):
    return lambda t: plain_intake.items(
        t["intake_runs"], t["intake_files"], workflow_types
    )


@pytest.fixture(scope="module")
def tables(dirty):
    return dirty


def test_parse_job_requests_preserves_exact_parameter_values(spark, dirty):
    actual = collect_dicts(tickets.parse_job_requests(spark, dirty.path))
    expected = [
        values.only(row, " ".join(actual[0]))
        for row in plain_tickets.parse_tickets(dirty["job_requests"])
    ]
    assert_same_rows(
        [
            row | {"params_json": plain_tickets.parse_json_exact(row["params_json"])}
            for row in actual
        ],
        expected,
    )


def test_searches_land_recorded_responses_and_update_ranks(spark, dirty):
    queries = (
        relevance.build_serp_targets,
        fetches.fetch_serp_responses,
        fetches.fetch_targets_to_ranks,
    )
    targets, outcomes, ranks = run_in_parallel(
        spark,
        *(lambda query=query: query(spark, dirty.path).toArrow() for query in queries),
    )
    assert_matches(
        outcomes, plain_fetches.fetch_search_results(dirty, targets.to_pylist())
    )
    assert_matches(ranks, plain_fetches.ranks_after_fetch(dirty, targets.to_pylist()))
    assert LOADED_AT in ranks["loaded_at"].to_pylist()


def test_streamed_files_are_loaded_exactly_once(spark, dirty):
    loaded_df = streams.stream_land_files(spark, dirty.path).filter(
        "loaded_at IS NOT NULL"
    )
    assert_matches(
        loaded_df.drop("loaded_at").toArrow(), store.land_files(dirty["extract_files"])
    )
