"""Reference implementation of the transformations from raw rows to staging tables and marts."""

import re
from datetime import date

from tests.brute_force.values import (
    get_at_path,
    compact,
    first_non_empty,
    first,
    group_rows,
    parse_json,
    strip_bom,
    only,
    sha256,
    get_scalar_texts,
)

RANK_PATHS = [
    f"response{tail}"
    for tail in (".reviews", ".place.reviews", ".organic", ".results", ".data", "")
]
FACILITY_ID_FIELDS = "facility_id place_id fid gid"


def extract_objects(raw_rows, kind):
    for row in raw_rows:
        document = parse_json(strip_bom(row["raw_payload"]))
        paths = RANK_PATHS if kind == "serp_relevance" else ["data", ""]
        path = first(
            path for path in paths if isinstance(get_at_path(document, path), list)
        )
        if row["dataset_kind"] == kind and path is not None:
            for element_no, item in enumerate(get_at_path(document, path), 1):
                if isinstance(item, dict):
                    context = {
                        "element_no": element_no,
                        "rank_source": path,
                        "document": document,
                    }
                    yield item, {
                        **row,
                        **context,
                        "content_hash": sha256(compact(item)),
                    }


def integer(text):
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def real_date(text):
    try:
        return (
            date(*map(int, text.split("-")))
            if re.fullmatch(r"[0-9]{4}(-[0-9]{1,2}){2}", text)
            else None
        )
    except ValueError:
        return None


def _parse_common_review_fields(item, row):
    review_id = (
        first_non_empty(get_scalar_texts(item, "review_id review_gid id"))
        or row["content_hash"]
    )
    return {
        **row,
        "review_id": review_id,
        "rating": first(map(integer, get_scalar_texts(item, "rating review_rating"))),
    }


def parse_reviews(raw_rows):
    for item, row in extract_objects(raw_rows, "reviews"):
        input_paths = " ".join(f"input.{name}" for name in FACILITY_ID_FIELDS.split())
        dates = get_scalar_texts(item, "review_date") + [
            text[:10] for text in get_scalar_texts(item, "timestamp date")
        ]
        if facility_id := first_non_empty(
            get_scalar_texts(item, f"{FACILITY_ID_FIELDS} {input_paths} input.url url")
        ):
            yield _parse_common_review_fields(item, row) | {
                "facility_id": facility_id,
                "review_text": first(
                    get_scalar_texts(item, "text review_text review comment")
                ),
                "review_date": first(map(real_date, dates)),
                "raw_review_json": compact(item),
            }


def parse_facilities(raw_rows):
    for item, row in extract_objects(raw_rows, "facilities"):
        yield row | {
            "facility_id": first_non_empty(
                get_scalar_texts(item, f"{FACILITY_ID_FIELDS} url")
            )
            or row["content_hash"],
            "facility_type": first(
                get_scalar_texts(item, "facility_type category type")
            ),
            "facility_name": first(get_scalar_texts(item, "facility_name name title")),
            "address": first(get_scalar_texts(item, "address full_address")),
            "google_map_url": first(
                get_scalar_texts(item, "google_map_url url maps_url")
            ),
            "fid": first(get_scalar_texts(item, "fid place_id gid")),
        }


def parse_ranks(raw_rows):
    for item, row in extract_objects(raw_rows, "serp_relevance"):
        request = get_at_path(row["document"], "request")
        if facility_id := first_non_empty(
            get_scalar_texts(item, FACILITY_ID_FIELDS)
            + get_scalar_texts(request, "facility_id")
            + get_scalar_texts(item, "url")
            + get_scalar_texts(request, "url")
        ):
            yield _parse_common_review_fields(item, row) | {
                "facility_id": facility_id,
                "rank_position": row["element_no"],
                "review_text": first(
                    get_scalar_texts(
                        item, "text review_text review snippet description"
                    )
                ),
                "author_name": first(
                    get_scalar_texts(item, "author_name author user.name name")
                ),
                "request_url": first(get_scalar_texts(request, "url")),
                "zone_name": first(get_scalar_texts(request, "zone")),
                "raw_rank_json": compact(item),
            }


def recency(row):
    tie_breakers = only(
        row, "source_run_id raw_object_uri element_no content_hash"
    ).values()
    return (
        row["extracted_at"],
        row["loaded_at"],
        -row.get("rank_position", 0),
        *tie_breakers,
    )


def reviews(raw_rows):
    return [
        max(versions, key=recency)
        for versions in group_rows(
            parse_reviews(raw_rows), "facility_id review_id"
        ).values()
    ]


def build_facilities(raw_rows):
    for versions in group_rows(parse_facilities(raw_rows), "facility_id").values():
        yield max(versions, key=recency) | {
            "first_seen_at": min(row["extracted_at"] for row in versions),
            "updated_at": max(row["loaded_at"] for row in versions),
        }


def build_ranks(raw_rows, rank_limit=float("inf")):
    latest_rows = (
        max(versions, key=recency)
        for versions in group_rows(
            parse_ranks(raw_rows), "facility_id review_id rank_source"
        ).values()
    )
    return [row for row in latest_rows if row["rank_position"] <= rank_limit]
