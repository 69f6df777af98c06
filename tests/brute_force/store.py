"""Reference implementation of object landing, loading, replay and verification."""

import csv
import io
import re
from datetime import UTC, datetime
from urllib.parse import unquote

from tests.brute_force.values import (
    INVALID_JSON,
    file_extension,
    first_non_empty,
    first,
    parse_json,
    sha256,
    strip,
    get_scalar_texts,
    decode_utf8,
    resolve_status,
)

RAW_TABLE_BY_KIND = {
    "reviews": "raw_reviews",
    "facilities": "raw_facilities",
    "serp_relevance": "raw_serp_responses",
}
MANIFEST_SUFFIX = ".manifest.json"


def validate_files(files):
    for file in files:
        text = decode_utf8(file["file_bytes"])
        extension = file_extension(file["source_file"])
        status = resolve_status(
            bad_kind=file["dataset_kind"] not in RAW_TABLE_BY_KIND,
            bad_suffix=extension not in (".json", ".csv"),
            bad_encoding=text is None,
            bad_json=extension == ".json" and parse_json(text) is INVALID_JSON,
            no_header=extension == ".csv"
            and not any(
                map(strip, next(csv.reader(io.StringIO(text, newline="")), []))
            ),
            bad_run_id=not any(map(str.isalnum, file["source_run_id"])),
        )
        yield file | {"status": status, "byte_size": len(file["file_bytes"])}


def land_files(files):
    for file in validate_files(files):
        if file["status"] == "ok":
            extracted_at = file["extracted_at"]
            digest = sha256(file["file_bytes"])
            extension = file_extension(file["source_file"])
            sanitized_run_id = re.sub(r"[^\w.]", "-", file["source_run_id"]).strip(
                "-_."
            )[:120]
            prefix = f"raw/{file['dataset_kind']}/{extracted_at:%Y/%m/%d}/source_run_id={sanitized_run_id}"
            object_name = (
                f"{prefix}/{extracted_at:%Y%m%dT%H%M%SZ}_{digest[:12]}{extension}"
            )
            yield file | {
                "object_name": object_name,
                "content_type": (
                    "text/csv" if extension == ".csv" else "application/json"
                ),
                "sha256": digest,
                "payload_sha256": digest,
                "raw_object_uri": f"gs://raw-zone.example/{object_name}",
                "raw_payload": decode_utf8(file["file_bytes"]),
                "source_system": "scrape_api",
            }


def _parse_timestamp(text):
    """Parse an ISO 8601 timestamp, defaulting to UTC. Return None if it is invalid.

    The regex is needed because ``fromisoformat`` also accepts date-only values and a stray character before the offset.
    """
    try:
        timestamp = datetime.fromisoformat(
            text if re.fullmatch(r"[\d-]+[T ][\d:.,]*\d(Z|[-+][\d:]+)?", text) else ""
        )
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_load_plan(manifest_bytes, raw_uri=None):
    manifest = parse_json(decode_utf8(manifest_bytes))
    kind, bucket, object_name = (
        strip(first(get_scalar_texts(manifest, path)) or "")
        for path in ("dataset_kind", "bucket", "object_name")
    )
    row = {
        "target_table": RAW_TABLE_BY_KIND.get(kind),
        "dataset_kind": kind,
        "source_run_id": first(get_scalar_texts(manifest, "source_run_id")),
        "raw_object_uri": first_non_empty(
            [
                raw_uri,
                *get_scalar_texts(manifest, "gcs_uri raw_object_uri"),
                bucket and object_name and f"gs://{bucket}/{object_name}",
            ]
        ),
        "payload_sha256": first(get_scalar_texts(manifest, "sha256")) or "",
        "extracted_at": first(
            map(_parse_timestamp, get_scalar_texts(manifest, "extracted_at"))
        ),
        "source_system": "scrape_api",
    }
    status = resolve_status(
        bad_manifest=not isinstance(manifest, dict),
        bad_kind=kind not in RAW_TABLE_BY_KIND,
        bad_uri=not (row["raw_object_uri"] or "").startswith("gs://"),
        incomplete=None in row.values(),
    )
    return {"status": status} | (row if status == "ok" else {})


def build_load_plans(objects):
    return [
        {"manifest_uri": row["object_uri"], **_build_load_plan(row["object_bytes"])}
        for row in objects
        if row["object_uri"].endswith(MANIFEST_SUFFIX)
    ]


def load_raw_rows(objects, loaded_at=None):
    objects_by_uri = {row["object_uri"]: row for row in objects}
    for plan in build_load_plans(objects):
        payload = objects_by_uri.get(plan["manifest_uri"].removesuffix(MANIFEST_SUFFIX))
        if (
            plan["status"] == "ok"
            and payload
            and (text := decode_utf8(payload["object_bytes"])) is not None
        ):
            completed_at = max(
                payload["written_at"],
                objects_by_uri[plan["manifest_uri"]]["written_at"],
            )
            yield plan | {"raw_payload": text, "loaded_at": loaded_at or completed_at}


def resolve_replays(requests, objects):
    bytes_by_uri = {row["object_uri"]: row["object_bytes"] for row in objects}
    for request in requests:
        manifest_uri = request["manifest_uri"] or request["raw_uri"] + MANIFEST_SUFFIX
        uri_matches = [
            re.fullmatch(r"(?s)(gs://[^/]+/)(.+)", uri)
            for uri in (request["raw_uri"], manifest_uri)
        ]
        payload, manifest = (
            match and bytes_by_uri.get(match[1] + unquote(match[2]))
            for match in uri_matches
        )
        status = resolve_status(
            bad_uri=None in uri_matches,
            not_found=None in (payload, manifest),
            bad_payload=decode_utf8(payload or b"") is None,
        )
        outcome = (
            _build_load_plan(manifest, request["raw_uri"])
            if status == "ok"
            else {"status": status}
        )
        if outcome["status"] == "ok":
            outcome |= {
                "raw_payload": decode_utf8(payload),
                "loaded_at": request["requested_at"],
            }
        yield {
            "replay_id": request["replay_id"],
            "manifest_uri": manifest_uri,
            **outcome,
        }


def verify_objects(objects):
    payloads = {
        row["object_uri"]: row["object_bytes"]
        for row in objects
        if not row["object_uri"].endswith(MANIFEST_SUFFIX)
    }
    manifests = {
        row["object_uri"].removesuffix(MANIFEST_SUFFIX): row["object_bytes"]
        for row in objects
        if row["object_uri"] not in payloads
    }
    for uri in payloads | manifests:
        size, digest = (
            (len(payloads[uri]), sha256(payloads[uri]))
            if uri in payloads
            else (None, None)
        )
        manifest = parse_json(decode_utf8(manifests.get(uri, b"")))
        expected_digest = first_non_empty(get_scalar_texts(manifest, "sha256")) or ""
        status = resolve_status(
            no_payload=uri not in payloads,
            no_manifest=uri not in manifests,
            bad_manifest=not isinstance(manifest, dict),
            size_mismatch=get_scalar_texts(manifest, "byte_size")
            not in ([], [str(size)]),
            no_checksum=not expected_digest,
            checksum_mismatch=expected_digest.lower() != digest,
        )
        yield {
            "payload_uri": uri,
            "status": status,
            "actual_size": size,
            "actual_sha256": digest,
        }
