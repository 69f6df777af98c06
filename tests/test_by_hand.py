"""Test queries against hand-computed results on small synthetic tables."""

import hashlib
import json
from datetime import date

import pytest

from placemart.plans.upkeep import audit_payload_coverage
from placemart.queries import intake, migration, monitoring, reports, tickets
from placemart.tables import (
    INTAKE_FILES,
    INTAKE_RUNS,
    JOB_REQUESTS,
    LEGACY_REVIEWS,
    RAW_FACILITIES,
    RAW_REVIEWS,
    RAW_SERP_RESPONSES,
    RAW_TABLES,
    UNPARSED_PAYLOADS,
)
from tests.support import (
    append_raw_rows,
    day,
    make_raw_row,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns sorted rows. Raw tables default to empty."""

    def run_query(query, tables, *columns):
        return collect_sorted_tuples(
            query(
                spark,
                write_tables(tmp_path, dict.fromkeys(RAW_TABLES.values(), []) | tables),
            ),
            *columns,
        )

    return run_query


def reviews(review_ids, facility_id="f", **fields):
    return [{"id": review_id, "fid": facility_id, **fields} for review_id in review_ids]


def test_run_lineage(run):
    first = make_raw_row(reviews("ab"), fetched=1, loaded=2, run="first", uri="one")
    raw_rows = [
        first,
        first,
        make_raw_row(reviews("bc"), fetched=3, run="second"),
        make_raw_row(reviews("a"), fetched=1, run="tied"),
    ]
    assert run(
        monitoring.run_lineage,
        {RAW_REVIEWS: [*raw_rows, make_raw_row("[", fetched=4, run="broken")]},
    ) == [
        ("broken", 1, 1, day(4), day(4), 0, 0, 0, 0),
        ("first", 2, 1, day(1), day(2), 4, 2, 2, 1),
        ("second", 1, 1, day(3), day(3), 2, 2, 1, 2),
        ("tied", 1, 1, day(1), day(1), 1, 1, 1, 0),
    ]


def test_top_facilities_by_type(run):
    ratings_by_facility = {
        "best": [5] * 5,
        "more": [4] * 6,
        "a": [3, 5, 4, 4, 4],
        "b": [4] * 5,
        "few": [5] * 4 + [80],
        "untyped": [5] * 5,
    }
    rated_reviews = [
        review
        for facility_id, ratings in ratings_by_facility.items()
        for n, rating in enumerate(ratings)
        for review in reviews([n], facility_id, rating=rating)
    ]
    facilities = [
        {"fid": facility_id, "type": "" if facility_id == "untyped" else "inn"}
        for facility_id in ratings_by_facility
    ]
    tables = {
        RAW_REVIEWS: [make_raw_row(rated_reviews)],
        RAW_FACILITIES: [make_raw_row(facilities, "facilities")],
    }
    assert run(reports.top_facilities_by_type, tables) == [
        ("inn", 1, "best", None, 5, 5.0),
        ("inn", 2, "more", None, 6, 4.0),
        ("inn", 3, "a", None, 5, 4.0),
        ("inn", 4, "b", None, 5, 4.0),
    ]


def test_relevance_rank_summary(run):
    responses = [
        reviews("az", rating=1),
        reviews("a", rating=4) + reviews("b", rating=80),
    ]
    tables = {
        RAW_REVIEWS: [make_raw_row(reviews("ab", rating=5) + reviews("c", rating=2))],
        RAW_SERP_RESPONSES: [
            make_raw_row({"response": response}, "serp_relevance", fetch_day)
            for fetch_day, response in enumerate(responses)
        ],
    }
    assert run(reports.relevance_rank_summary, tables) == [
        ("f", "response", 3, day(1), 1, 2, 2.5, 4.0)
    ]


def test_missing_review_keys_and_their_causes(run):
    keys = [
        ("007", "a"),
        ("7", "B "),
        ("7", "B "),
        ("old", "c"),
        ("007", None),
        ("007", "gone"),
    ]
    tables = {
        RAW_REVIEWS: [make_raw_row(reviews("abc", "007"))],
        LEGACY_REVIEWS: [key[::-1] for key in keys],
    }
    assert run(migration.list_missing_review_keys, tables) == [
        ("007", "b", "legacy", 1),
        ("007", "c", "legacy", 1),
        ("007", "gone", "mart", 1),
        ("007", None, "mart", 1),
        ("7", "B ", "mart", 2),
        ("old", "c", "mart", 1),
    ]
    assert run(migration.explain_missing_review_keys, tables) == [
        ("007", "gone", 1, "absent", None, None),
        ("007", None, 1, "no_review_id", None, None),
        ("7", "B ", 2, "respelled", "007", "b"),
        ("old", "c", 1, "other_facility", "007", "c"),
    ]


def test_find_damaged_loads(run):
    loads = [
        ("intact", "[1]"),
        ("once", "[1]"),
        ("once", "[1"),
        ("always", "["),
        ("always", None),
    ]
    raw_rows = [
        make_raw_row(text, uri=uri)
        | {"payload_sha256": hashlib.sha256(b"[1]").hexdigest()}
        for uri, text in loads
    ]
    assert run(
        monitoring.find_damaged_loads,
        {RAW_REVIEWS: [*raw_rows, make_raw_row("[", uri="no checksum")]},
    ) == [
        ("raw_reviews", "always", 2, 2, True),
        ("raw_reviews", "once", 2, 1, False),
    ]


def test_facility_fetch_yield(run):
    raw_rows = [
        make_raw_row(reviews(review_ids), fetched=fetch_day)
        for review_ids, fetch_day in (("ab", -1), ("ab", -1), ("abc", 1), ("c", 2))
    ]
    assert run(monitoring.facility_fetch_yield, {RAW_REVIEWS: raw_rows}) == [
        ("f", date(2026, 3, 1), 2, 2, 1.0),
        ("f", date(2026, 4, 1), 4, 1, 0.25),
    ]


def test_unreadable_values_of_every_json_type_are_profiled(run):
    ratings = [4, None, "4/5", "12/20", {"value": 4}, {"value": 5}, [3], True]
    payload = [
        *({"rating": rating} for rating in ratings),
        {"review_date": None, "date": {"day": 1}},
    ]
    assert run(
        monitoring.profile_unreadable_values,
        {RAW_REVIEWS: [make_raw_row(payload)]},
        "field",
        "shape",
        "object_count",
    ) == [
        ("rating", "9/9", 2),
        ("rating", "[9]", 1),
        ("rating", "true", 1),
        ("rating", '{"value":9}', 2),
        ("review_date", '{"day":9}', 1),
    ]


def test_params_json_sorts_keys_recursively_and_preserves_numeric_literals(run):
    params_json = r'{"z": 1e400, "b": [{"y": 1e-400, "x": {}}, [], "}"], "a": 0, "\u0061": 12345678901234567890.5}'
    assert run(
        tickets.parse_job_requests,
        {JOB_REQUESTS: [(1, f"/run-reviews ```json {params_json}```")]},
        "params_json",
    ) == [
        (
            r'{"\u0061":12345678901234567890.5,"b":[{"x":{},"y":1e-400},[],"}"],"z":1e400}',
        )
    ]


def test_planned_requests_and_their_coverage(run):
    tables = {
        INTAKE_FILES: [("a.csv", "web,id\nu,fresh\nu,stale\nv,unseen\nw,\n")],
        INTAKE_RUNS: [
            (1, "a.csv", "reviews"),
            (2, "a.csv", "reviews", None, 4),
            (3, "a.csv", "reviews", None, 5),
        ],
        RAW_REVIEWS: [
            make_raw_row(reviews("a", "fresh"), fetched=0),
            make_raw_row(reviews("a", "stale"), fetched=-0.001),
        ],
    }
    assert run(intake.intake_crawl_coverage, tables) == [
        (1, 4, 1, 1, 1, 1, 1),
        (2, 1, 0, 1, 0, 0, 0),
    ]
    all_rows_request, last_row_request = run(
        intake.plan_snapshot_requests,
        tables,
        "run_id",
        "batch_no",
        "item_count",
        "items_json",
    )
    assert (
        all_rows_request[:3],
        last_row_request[:3],
        json.loads(last_row_request[3]),
    ) == ((1, 1, 4), (2, 1, 1), [{"url": "w", "days_limit": 10}])


def test_payloads_exceeding_json_parser_limits_are_quarantined(warehouse):
    oversized_fields = {
        "deep": f'"extra": {"[" * 1001}{"]" * 1001}',
        "long name": f'"{"n" * 50_001}": 1',
        "long number": f'"extra": {"1" * 1001}',
        "long string": f'"text": "{"x" * 20_100_000}"',
    }
    warehouse.create(*RAW_TABLES.values())
    append_raw_rows(
        warehouse,
        RAW_REVIEWS,
        [
            make_raw_row(f'[{{"fid": "f", {field}}}]', uri=name)
            for name, field in oversized_fields.items()
        ],
    )
    audit_payload_coverage(warehouse)
    assert collect_sorted_tuples(
        warehouse.read(UNPARSED_PAYLOADS), "raw_object_uri"
    ) == list(zip(oversized_fields))
