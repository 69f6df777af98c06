"""Reference implementation of ticket parsing and release evidence validation."""

import json
import re
from decimal import Decimal
from placemart.workflows import COMMANDS
from tests.brute_force.values import (
    INVALID_JSON,
    get_at_path,
    first,
    parse_json,
    strip,
    resolve_status,
)


def parse_json_exact(text, pairs_hook=list):
    """Return a comparable repr of parsed JSON that preserves numeric precision and, by default, key order."""
    return repr(
        json.loads(
            text,
            parse_float=Decimal,
            object_pairs_hook=lambda pairs: ("object", pairs_hook(pairs)),
        )
    )


def parse_tickets(tickets):
    for ticket in tickets:
        body = ticket["request_body"] or ""
        command = first(name for name in COMMANDS if name in body)
        _, *after_opening_fence = re.split("(?i)```json", body, maxsplit=1)
        block, closing_fence, _ = "".join(after_opening_fence).partition("```")
        params = parse_json(strip(block), as_written=False) if closing_fence else {}
        status = resolve_status(
            no_command=not command,
            bad_json=params is INVALID_JSON,
            not_object=not isinstance(params, dict),
        )
        command, params = (command, params) if status == "ok" else ("", {})
        yield ticket | {
            "status": status,
            "command": command,
            "workflow_type": COMMANDS.get(command, ""),
            "dataset_kind": {"": "", "/run-facility": "facilities"}.get(
                command, "reviews"
            ),
            "params": params,
            "param_names": sorted(params),
            "params_json": parse_json_exact(
                strip(block) if params else "{}",
                lambda pairs: sorted(dict(pairs).items()),
            ),
        }


def _split_path(path):
    segments = re.split(r"[\\/]", strip(path))
    return (
        []
        if segments[0] == "" or ".." in segments
        else [segment for segment in segments if segment not in ("", ".")]
    )


def _evidence_findings(record):
    def field_matches(path, pattern):
        return isinstance(get_at_path(record, path), str) and re.fullmatch(
            pattern, get_at_path(record, path), re.S
        )

    run_id_pattern = r"\s*\d+\s*"
    gcs_uri_pattern = "gs://.*"
    repo_url_pattern = r"https://code\.example/team/reviews.*"
    checks = {
        name: name in record
        for name in (
            "preflight",
            "issueops",
            "extract",
            "load_transform",
            "compatibility_audit",
        )
    }
    checks |= {
        f"{name}.run_id": field_matches(f"{name}.run_id", run_id_pattern)
        for name in checks
        if name != "issueops"
    }
    patterns = {
        "extract.raw_payload_gcs_uri": gcs_uri_pattern,
        "extract.raw_manifest_gcs_uri": gcs_uri_pattern,
        "preflight.summary_url": rf"{repo_url_pattern}/actions/runs/\d+",
        "issueops.issue_url": rf"{repo_url_pattern}/issues/\d+",
        "preflight.dry_run_artifact": r"work-bigquery-dry-run\.json",
        "issueops.approved_comment": "/承認",
        "compatibility_audit.artifact": r"compatibility-audit\.json",
        "load_transform.raw_load_job_id": r".*\S.*",
    }
    checks["exports"] = isinstance(record.get("exports"), dict)
    for mart in (
        ("fact_reviews", "dim_facilities", "fact_review_relevance_ranks")
        if checks["exports"]
        else ()
    ):
        checks[f"exports.{mart}"] = mart in record["exports"]
        if mart in record["exports"]:
            patterns |= {
                f"exports.{mart}.run_id": run_id_pattern,
                f"exports.{mart}.gcs_uri": gcs_uri_pattern,
            }
    transform_path = "load_transform.transform_run_id"
    commands = get_at_path(record, "issueops.commands")
    exceptions = record.get("exceptions")
    warnings = {
        "exceptions": isinstance(exceptions, list) and exceptions,
        transform_path: not field_matches(transform_path, r".*\S.*"),
    }
    checks |= {path: field_matches(path, pattern) for path, pattern in patterns.items()}
    checks |= {
        path: get_at_path(record, path) is True
        for path in (
            "compatibility_audit.run_transform",
            "compatibility_audit.fail_on_diff",
        )
    }
    checks["issueops.commands"] = isinstance(commands, list) and all(
        name in commands for name in COMMANDS
    )
    checks["exceptions"] = isinstance(exceptions, list | None)
    checks[transform_path] = warnings[transform_path] or field_matches(
        transform_path, run_id_pattern
    )
    return sorted(path for path, passed in checks.items() if not passed), [
        path for path, flagged in warnings.items() if flagged
    ]


def validate_evidence(records):
    for row in records:
        record = parse_json(row["evidence_json"])
        errors, warnings = (
            _evidence_findings(record) if isinstance(record, dict) else (["$"], [])
        )
        yield row | {"valid": not errors, "errors": errors, "warnings": warnings}
