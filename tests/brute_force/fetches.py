"""Reference implementation of the fetch jobs, replaying recorded replies one request at a time."""

import json

from placemart.queries.defaults import LOADED_AT
from tests.brute_force import intake, marts, store
from tests.brute_force.values import (
    INVALID_JSON,
    group_rows,
    parse_json,
    strip,
    resolve_status,
)

TERMINAL_STATES = dict.fromkeys(
    ["ready", "done", "completed", "success"], True
) | dict.fromkeys(["failed", "error", "cancelled"], False)


def _latest_reply_by_url(replies):
    return {
        row["url"]: row
        for row in sorted(
            replies, key=lambda row: (row["recorded_at"], row["reply_id"])
        )
    }


def _build_fetch_result(request, reply, kind, status, payload):
    if status != "ok":
        return request | {"status": status}
    file = {
        "source_file": "a.json",
        "source_run_id": request["request_key"],
        "dataset_kind": kind,
    }
    (landed,) = store.land_files(
        [file | {"extracted_at": reply["recorded_at"], "file_bytes": payload.encode()}]
    )
    return (
        request | landed | {"status": "ok", "payload": payload, "loaded_at": LOADED_AT}
    )


def fetch_snapshots(tables):
    runs = tables["intake_runs"]
    files = tables["intake_files"]
    replies = _latest_reply_by_url(tables["snapshot_replies"])
    valid_run_ids = {
        run["run_id"]
        for run in intake.validate_runs(runs, files)
        if run["status"] == "ok"
    }
    for item in intake.items(
        [run for run in runs if run["run_id"] in valid_run_ids],
        files,
        ("facility", *intake.REVIEW_TYPES),
    ):
        reply = replies.get(item["url"], {})
        polls = [
            (
                poll["after_seconds"],
                TERMINAL_STATES.get(strip(poll["status"] or "").lower()),
            )
            for poll in reply.get("polls") or []
        ]
        terminal_polls = sorted(
            poll for poll in polls if None not in poll and poll[0] < 5400
        )
        status = resolve_status(
            no_reply=not reply,
            refused=reply.get("trigger_status") not in range(200, 300),
            no_snapshot_id=not strip(reply.get("snapshot_id") or ""),
            timed_out=not terminal_polls,
            snapshot_failed=terminal_polls and not terminal_polls[0][1],
            download_failed=reply.get("download_status") not in range(200, 300),
            not_json=parse_json(reply.get("download_body")) is INVALID_JSON,
        )
        kind = "facilities" if item["workflow_type"] == "facility" else "reviews"
        snapshot_id = reply.get("snapshot_id")
        request = item | {
            "request_key": f"{item['run_id']}-{item['row_no']}",
            "dataset_kind": kind,
            "snapshot_id": snapshot_id,
        }
        yield _build_fetch_result(
            request,
            reply,
            kind,
            status,
            f'{{"snapshot_id":{json.dumps(snapshot_id)},"data":{reply.get("download_body")}}}',
        )


def fetch_search_results(tables, targets):
    replies = _latest_reply_by_url(
        row for row in tables["serp_replies"] if row["zone_name"] == "serp_api2"
    )
    for target in targets:
        reply = replies.get(target["url"], {})
        status = resolve_status(
            no_reply=not reply,
            refused=reply.get("http_status") not in range(200, 300),
            not_json=parse_json(reply.get("body")) is INVALID_JSON,
        )
        request_body = {
            "url": target["url"],
            "zone": "serp_api2",
            "facility_id": target["facility_id"],
        }
        request_body = json.dumps(request_body, ensure_ascii=False, separators=",:")
        envelope = f'{{"request":{request_body},"response":{reply.get("body")}}}'
        request = target | {
            "request_key": f"{target.get('run_id', 'recent')}-{target['index']}",
            "source": "recent",
        }
        yield _build_fetch_result(request, reply, "serp_relevance", status, envelope)


def compute_fetch_changes(tables):
    fetched = [row for row in fetch_snapshots(tables) if row["status"] == "ok"]
    existing_facility_ids = {
        row["facility_id"] for row in marts.build_facilities(tables["raw_facilities"])
    }
    facilities = {
        row["facility_id"]: row
        for row in marts.build_facilities(tables["raw_facilities"] + fetched)
    }
    previous_reviews = {
        (row["facility_id"], row["review_id"]): row
        for row in marts.reviews(tables["raw_reviews"])
    }
    reviews = group_rows(marts.reviews(tables["raw_reviews"] + fetched), "facility_id")
    for facility_id in {*facilities, *(facility_id for facility_id, in reviews)}:
        pairs = [
            (previous_reviews.get((facility_id, row["review_id"])), row)
            for row in reviews.get((facility_id,), [])
        ]
        columns = ("rating", "review_text", "review_date")
        yield facilities.get(facility_id, {"facility_id": facility_id}) | {
            "new_facility": facility_id in facilities
            and facility_id not in existing_facility_ids,
            "review_count": len(pairs),
            "new_review_count": sum(old is None for old, _ in pairs),
            "changed_review_count": sum(
                any(old[col] != new[col] for col in columns)
                for old, new in pairs
                if old
            ),
        }


def ranks_after_fetch(tables, targets):
    intake_targets = intake.items(
        tables["intake_runs"], tables["intake_files"], ("serp_relevance",)
    )
    fetched = [
        row
        for row in fetch_search_results(tables, targets + intake_targets)
        if row["status"] == "ok"
    ]
    previous_ranks = group_rows(
        marts.build_ranks(tables["raw_serp_responses"]),
        "facility_id review_id rank_source",
    )
    for row in marts.build_ranks(tables["raw_serp_responses"] + fetched, 10):
        (old,) = previous_ranks.get(
            (row["facility_id"], row["review_id"], row["rank_source"]), [{}]
        )
        yield row | {"previous_position": old.get("rank_position")}
