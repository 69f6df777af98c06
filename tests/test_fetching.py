"""Test fetching against a fake scrape service. The responses and token are synthetic."""

import io
import json
import time
from collections import Counter

import pytest

from placemart.fetching.calls import FETCH_LOG, CallLimits
from placemart.fetching.recorded import recorded_snapshots
from placemart.fetching.searches import fetch_searches
from placemart.fetching.service import HttpScrapeService
from placemart.fetching.snapshots import fetch_snapshots, build_snapshot_requests
from placemart.operators.staging import parse_ranks, parse_reviews
from placemart.plans.extract import FetchConfig, run_extracts
from placemart.tables import (
    FACT_REVIEWS,
    INTAKE_FILES,
    INTAKE_RUNS,
    RAW_REVIEWS,
    RAW_SERP_RESPONSES,
    REJECTED_RUNS,
    SNAPSHOT_REPLIES,
    STAGED_REVIEWS,
)
from tests.support import (
    day,
    create_df,
    collect_dicts,
    stop_before_writing,
    collect_sorted_tuples,
)

BUCKET = "gs://bucket"


def make_fake_service(call_log, inject_faults: bool):
    """Build a fake service that logs paid calls to ``call_log``. With ``inject_faults``, the URL selects the fault."""

    class FakeService:
        def pay(self, url):
            start_time = time.time()
            time.sleep(0.05)
            with open(call_log, "a") as log_file:
                print(url, start_time, time.time(), file=log_file)
            if inject_faults and url == "refused":
                raise ConnectionError("refused")

        def start_snapshot(self, request_key, dataset_kind, items_json):
            url = json.loads(items_json)[0]["url"]
            self.pay(url)
            return url

        def snapshot_state(self, snapshot_id):
            return (
                {"slow": "running", "lost": "failed"}.get(snapshot_id, "ready")
                if inject_faults
                else "ready"
            )

        def download_snapshot(self, snapshot_id):
            return (
                "[{"
                if inject_faults and snapshot_id == "garbled"
                else json.dumps([{"id": "r", "fid": snapshot_id}])
            )

        def search(self, request_key, zone, url):
            self.pay(url)
            return (
                "<html>\n"
                if url == "page"
                else json.dumps({"organic": [{"id": "r"}]}, indent=2)
            )

    return FakeService()


def count_paid_calls(call_log):
    return Counter(line.split()[0] for line in call_log.read_text().splitlines())


def test_builds_batched_requests_for_valid_runs_only(spark):
    files_df = create_df(
        spark,
        INTAKE_FILES.schema,
        [("a.csv", "web,id\nu1,1\n,2\nu3,\nu4,4\n"), ("a.txt", "web\nu\n")],
    )
    runs_df = create_df(
        spark, INTAKE_RUNS.schema, [(1, "a.csv", "reviews"), (2, "a.txt", "reviews")]
    )
    requests = {
        row["batch_no"]: json.loads(row["items_json"])
        for row in collect_dicts(build_snapshot_requests(runs_df, files_df, 3))
    }
    assert requests == {
        1: [
            {"url": "u1", "days_limit": 10, "facility_id": "1"},
            {"url": "u3", "days_limit": 10},
        ],
        2: [{"url": "u4", "days_limit": 10, "facility_id": "4"}],
    }


def test_rerun_repeats_paid_calls_only_for_failed_snapshots(spark, warehouse, tmp_path):
    urls = ["fine", "garbled", "lost", "refused", "slow"]
    call_log = tmp_path / "bill"
    files_df = create_df(
        spark, INTAKE_FILES.schema, [("a.csv", "\n".join(["web", *urls]))]
    )
    requests_df = build_snapshot_requests(
        create_df(spark, INTAKE_RUNS.schema, [(1, "a.csv", "reviews")]), files_df, 1
    )

    def run_fetch(inject_faults):
        outcomes_df = fetch_snapshots(
            warehouse,
            requests_df,
            make_fake_service(call_log, inject_faults),
            BUCKET,
            max_wait_seconds=0,
        )
        return [
            status
            for _, status in collect_sorted_tuples(outcomes_df, "batch_no", "status")
        ]

    assert run_fetch(inject_faults=True) == [
        "landed",
        "failed",
        "failed",
        "failed",
        "started",
    ]
    assert run_fetch(inject_faults=False) == ["landed"] * 5
    assert count_paid_calls(call_log) == {
        "fine": 1,
        "garbled": 2,
        "lost": 2,
        "refused": 2,
        "slow": 1,
    }
    assert collect_sorted_tuples(
        parse_reviews(warehouse.read(RAW_REVIEWS)), "facility_id"
    ) == list(zip(urls))


def test_searches_respect_concurrency_limit_and_resume(spark, warehouse, tmp_path):
    urls = ["page", "refused", *(f"u{n}" for n in range(8))]
    call_log = tmp_path / "bill"
    targets_df = create_df(
        spark,
        "index bigint, facility_id string, url string",
        [(n, f"f{n}", url) for n, url in enumerate(urls)],
    )

    def run_fetch(inject_faults):
        limits = CallLimits(max_parallel=2, calls_per_wave=5)
        return fetch_searches(
            warehouse,
            targets_df,
            make_fake_service(call_log, inject_faults),
            "run 1",
            BUCKET,
            pace=limits,
        )

    assert collect_sorted_tuples(
        run_fetch(inject_faults=True).filter("status != 'landed'"), "url", "error"
    ) == [("refused", "ConnectionError: refused")]
    assert (
        collect_sorted_tuples(run_fetch(inject_faults=False), "status")
        == [("landed",)] * 10
    )
    with stop_before_writing(warehouse, FETCH_LOG):
        run_fetch(inject_faults=False)
    assert count_paid_calls(call_log) == Counter([*urls, "refused"])
    call_intervals = [
        tuple(map(float, line.split()[1:]))
        for line in call_log.read_text().splitlines()
    ]
    assert (
        max(
            sum(start <= timestamp < end for start, end in call_intervals)
            for timestamp, _ in call_intervals
        )
        <= 2
    )
    raw_df = warehouse.read(RAW_SERP_RESPONSES)
    assert raw_df.count() == 10
    assert collect_sorted_tuples(parse_ranks(raw_df), "facility_id", "request_url") == [
        (f"f{n}", urls[n]) for n in range(1, 10)
    ]


def test_http_client_authenticates_and_omits_token_from_repr():
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"snapshot_id": "s/1", "status": "Ready"}')

    service = HttpScrapeService(
        "https://scrape.example/",
        "made-up-token",
        {"reviews": "d1"},
        open_url=fake_urlopen,
    )
    snapshot_id = service.start_snapshot("key", "reviews", '[{"url":"u"}]')
    assert service.snapshot_state(snapshot_id) == "ready"
    service.download_snapshot(snapshot_id)
    service.search("key", "zone", "u")
    assert [(request.get_method(), request.selector) for request in sent_requests] == [
        ("POST", "/datasets/v3/trigger?dataset_id=d1&format=json"),
        ("GET", "/datasets/v3/progress/s%2F1"),
        ("GET", "/datasets/v3/snapshot/s%2F1?format=json"),
        ("POST", "/request"),
    ]
    assert {request.get_header("Authorization") for request in sent_requests} == {
        "Bearer made-up-token"
    }
    assert "made-up-token" not in repr(service)


def test_extract_run_reports_failure_reasons_and_skips_landed_requests_on_resume(
    spark, warehouse
):
    success_reply = {
        "trigger_status": 200,
        "snapshot_id": "s",
        "polls": [(9, " Done"), (30, "failed")],
        "download_status": 200,
    }
    faults = {
        "refused": {"trigger_status": None},
        "no_snapshot_id": {"snapshot_id": ""},
        "timed_out": {
            "polls": [(None, "ready"), (5, None), (60, "running"), (5400, "ready")]
        },
        "snapshot_failed": {"polls": [(30, "ready"), (9, "CANCELLED")]},
        "download_failed": {"download_status": 404},
        "not_json": {"download_body": "[{"},
    }
    recordings = [
        ("fine", faults["refused"]),
        ("fine", {}),
        *faults.items(),
        (" no_reply", {}),
    ]
    body = {"download_body": '[{"id": "r", "fid": "f"}]', "recorded_at": day(1)}
    rows = [
        success_reply | body | {"reply_id": reply_id, "url": url} | fault
        for reply_id, (url, fault) in enumerate(recordings)
    ]
    files_df = create_df(
        spark,
        INTAKE_FILES.schema,
        [("a.csv", "\n".join(["web", "fine", "no_reply", *faults]))],
    )
    runs_df = create_df(
        spark, INTAKE_RUNS.schema, [(1, "a.csv", "reviews"), (2, "gone.csv", "reviews")]
    )
    request_counts = Counter()

    def fetch_recorded_replies(requests_df):
        request_counts.update(url for url, in collect_sorted_tuples(requests_df, "url"))
        return recorded_snapshots(
            create_df(spark, SNAPSHOT_REPLIES.schema, rows), requests_df
        )

    with stop_before_writing(warehouse, STAGED_REVIEWS), pytest.raises(
        InterruptedError
    ):
        run_extracts(
            warehouse, runs_df, files_df, FetchConfig(fetch_recorded_replies, BUCKET)
        )
    outcomes_df = run_extracts(
        warehouse, runs_df, files_df, FetchConfig(fetch_recorded_replies, BUCKET)
    )
    assert dict(collect_sorted_tuples(outcomes_df, "url", "error")) == {
        "fine": None
    } | {name: name for name in ["no_reply", *faults]}
    assert request_counts == {"fine": 1} | dict.fromkeys(["no_reply", *faults], 2)
    assert collect_sorted_tuples(warehouse.read(REJECTED_RUNS)) == [(2, "no_file")]
    assert collect_sorted_tuples(
        warehouse.read(RAW_REVIEWS), "source_run_id", "extracted_at"
    ) == [("1-1", day(1))]
    assert collect_sorted_tuples(warehouse.read(FACT_REVIEWS), "review_id") == [("r",)]
