"""Test the input validation, outputs and failure conditions of audits and quality gates."""

from datetime import date

import pytest

from placemart.operators import request_items
from placemart.plans import gates, relevance
from placemart.sources.outputs import get_current_output_path, read_csv_export
from placemart.tables import (
    FACT_RANKS,
    FACT_REVIEWS,
    INTAKE_FILES,
    INTAKE_RUNS,
    JOB_REQUESTS,
    RAW_FACILITIES,
    RAW_REVIEWS,
    RAW_SERP_RESPONSES,
    RELEASE_EVIDENCE,
)
from tests.brute_force.tickets import validate_evidence
from tests.support import (
    append_raw_rows,
    day,
    create_df,
    read_json_lines,
    make_ranking_row,
    make_raw_row,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "arguments",
    [
        {"mart": "raw_reviews"},
        {"legacy_keys": []},
        {"legacy_keys": ["id; drop"], "mart_keys": ["review_id"]},
        {"mart_keys": ["review_id", "facility_id"]},
        {"mart_keys": ["unknown"]},
        {"sample_limit": 0},
    ],
)
def test_audit_spec_rejects_invalid_parameters(arguments):
    with pytest.raises(ValueError):
        gates.KeyAuditSpec(
            **{"mart": "fact_reviews", "legacy_keys": ["review_id"], **arguments}
        )


def test_null_key_counts_as_missing_but_not_distinct_and_identical_inputs_pass(
    spark, tmp_path
):
    legacy_df, mart_df = (
        create_df(spark, "review_id string", zip(keys))
        for keys in ([None, None, "", "a"], ["a"])
    )
    report = gates.audit_rows(
        legacy_df,
        mart_df,
        gates.KeyAuditSpec("fact_reviews", ["review_id"]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(report) == [(4, 1, 2, 1, 2, 0, [None, ""], [], True)]
    strict_spec = gates.KeyAuditSpec("fact_reviews", ["review_id"], fail_on_diff=True)
    assert (
        not gates.audit_rows(legacy_df, legacy_df, strict_spec, str(tmp_path))
        .first()
        .has_diff
    )


def test_ticket_report_includes_valid_and_malformed_requests(spark, tmp_path):
    requests_df = create_df(
        spark,
        JOB_REQUESTS.schema,
        [
            (1, '/run-reviews ```json {"workers": "2"}```'),
            (2, "/run-reviews ```json {```"),
        ],
    )
    gates.check_tickets(requests_df, str(tmp_path))
    records_by_id = {
        record["request_id"]: record
        for record in read_json_lines(get_current_output_path(spark, str(tmp_path)))
    }
    assert (
        records_by_id[1]["command"],
        records_by_id[1]["params"],
        records_by_id[1]["valid"],
    ) == ("/run-reviews", '{"workers": "2"}', True)
    assert records_by_id[2]["errors"] == ["request:bad_json"]


def test_release_check_fails_on_warnings_only_when_enabled(spark, medium, tmp_path):
    validated_rows = list(validate_evidence(medium["release_evidence"]))
    warning_df = create_df(
        spark,
        RELEASE_EVIDENCE.schema,
        [row for row in validated_rows if row["valid"] and row["warnings"]],
    )
    invalid_df = create_df(
        spark,
        RELEASE_EVIDENCE.schema,
        [row for row in validated_rows if not row["valid"]],
    )
    repo_url = "https://code.example/team/reviews"
    gates.check_release(warning_df, repo_url, str(tmp_path), fail_on_errors=True)
    for evidence_df, fail_option in (
        (warning_df, "fail_on_warnings"),
        (invalid_df, "fail_on_errors"),
    ):
        with pytest.raises(gates.QualityGateError) as exc_info:
            gates.check_release(
                evidence_df, repo_url, str(tmp_path), **{fail_option: True}
            )
        assert len(read_json_lines(exc_info.value.report)) == evidence_df.count()


def test_crawl_coverage_assigns_each_item_to_one_category(spark):
    files_df = create_df(
        spark,
        INTAKE_FILES.schema,
        [("a.csv", "id,web\n,u\nnew,u\nstale,v\nfresh,w\nfresh,w\n")],
    )
    items_df = request_items.review_items(
        create_df(spark, INTAKE_RUNS.schema, [(1, "a.csv", "reviews")]), files_df
    )
    fetches = [("stale", day(-0.001)), ("fresh", day(-9)), ("fresh", day(0))]
    reviews_df = create_df(spark, "facility_id string, extracted_at timestamp", fetches)
    assert collect_sorted_tuples(
        request_items.compute_crawl_coverage(items_df, reviews_df, day(0))
    ) == [(1, 5, 2, 1, 1, 1, 2)]


def test_relevance_run_reports_targets_and_exports(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="days_back"):
        relevance.run_relevance(
            warehouse, str(tmp_path), date(2026, 4, 3), days_back=0, rank_limit=1
        )
    assert not warehouse.exists(FACT_REVIEWS)

    reviews = [
        {"id": "a", "fid": "f", "date": "2026-04-01", "url": "http://outranked"},
        {"id": "b", "fid": "f"},
        {
            "id": "old",
            "fid": "g",
            "date": "2026-03-31",
            "input": {"url": "http://seen"},
        },
        *({"id": "c", "fid": facility} for facility in ("g", "http://own", "no url")),
    ]
    append_raw_rows(warehouse, RAW_REVIEWS, [make_raw_row(reviews)])
    append_raw_rows(
        warehouse,
        RAW_FACILITIES,
        [
            make_raw_row(
                [{"fid": "f", "url": "http://dim"}, {"fid": "g", "url": ""}],
                "facilities",
            )
        ],
    )
    append_raw_rows(warehouse, RAW_SERP_RESPONSES, [make_ranking_row("ba", fetched=1)])
    run = relevance.run_relevance(
        warehouse, str(tmp_path), date(2026, 4, 3), days_back=2, rank_limit=1
    )

    assert run.target_list.count == 3
    assert [record["url"] for record in read_json_lines(run.target_list.location)] == [
        "http://dim",
        "http://seen",
        "http://own",
    ]
    for limit, expected_count in ((2, 2), (5000, 3)):
        assert (
            relevance.plan_searches(
                warehouse, f"{tmp_path}/few", date(2026, 4, 3), 2, limit
            ).count
            == expected_count
        )
    ranked = collect_sorted_tuples(
        run.reviews, "target_index", "review_id", "rank_position"
    )
    assert ranked == [(1, "a", None), (1, "b", 1), (2, "c", None), (3, "c", None)]
    row_counts = {
        mart: read_csv_export(spark, mart, f"{tmp_path}/{mart}.csv").count()
        for mart in run.exports
    }
    assert row_counts == {FACT_REVIEWS.name: 6, FACT_RANKS.name: 1}
