"""Parse payload objects into typed rows, handling field names that vary across feeds and over time."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, substring

from placemart.functions.json_text import first_non_empty, first_scalar, read_paths
from placemart.functions.text import parse_integer
from placemart.functions.times import parse_date
from placemart.operators.payloads import extract_payload_objects
from placemart.tables import (
    FACILITIES,
    REVIEWS,
    SERP_RELEVANCE,
    STAGED_RANKS,
    STAGED_REVIEWS,
)

# Candidate JSON paths for each column, in order of precedence.
FACILITY_IDS = ("facility_id", "place_id", "fid", "gid")
REVIEW_FIELDS = {
    "review_id": ("review_id", "review_gid", "id"),
    "facility_id": (
        *FACILITY_IDS,
        "input.facility_id",
        "input.place_id",
        "input.fid",
        "input.gid",
        "input.url",
        "url",
    ),
    "rating": ("rating", "review_rating"),
    "review_text": ("text", "review_text", "review", "comment"),
    "review_date": ("review_date", "timestamp", "date"),
    "review_url": ("input.url", "url"),
}
FACILITY_ATTRIBUTES = {
    "facility_type": ("facility_type", "category", "type"),
    "facility_name": ("facility_name", "name", "title"),
    "address": ("address", "full_address"),
    "google_map_url": ("google_map_url", "url", "maps_url"),
    "fid": ("fid", "place_id", "gid"),
}
FACILITY_FIELDS = {"facility_id": (*FACILITY_IDS, "url"), **FACILITY_ATTRIBUTES}
RANK_FIELDS = {
    "review_id": REVIEW_FIELDS["review_id"],
    "facility_id": (*FACILITY_IDS, "url"),
    "rating": REVIEW_FIELDS["rating"],
    "review_text": ("text", "review_text", "review", "snippet", "description"),
    "author_name": ("author_name", "author", "user.name", "name"),
}

_ISO_DATE_LENGTH = 10


def parse_reviews(raw: DataFrame) -> DataFrame:
    """Return one row per fetched review that has a facility ID, with lineage columns. Does not deduplicate."""
    objects = with_json_fields(extract_payload_objects(raw, REVIEWS), REVIEW_FIELDS)
    reviews = objects.withColumns(
        {
            "review_id": _id_or_hash(REVIEW_FIELDS["review_id"]),
            "facility_id": review_facility_id(),
            "rating": parsed_rating(),
            "review_text": first_scalar(*REVIEW_FIELDS["review_text"]),
            "review_date": parsed_review_date(),
            "review_url": first_non_empty(*REVIEW_FIELDS["review_url"]),
            "raw_review_json": col("object_json"),
        }
    )
    return reviews.filter("facility_id IS NOT NULL").selectExpr(
        *STAGED_REVIEWS.all_columns
    )


def parse_facilities(raw: DataFrame) -> DataFrame:
    """Return one row per fetched facility record, with lineage columns. A missing ID falls back to the content hash."""
    objects = with_json_fields(
        extract_payload_objects(raw, FACILITIES), FACILITY_FIELDS
    )
    return objects.select(
        "source_run_id",
        "raw_object_uri",
        "element_no",
        _id_or_hash(FACILITY_FIELDS["facility_id"]).alias("facility_id"),
        *(
            first_scalar(*paths).alias(name)
            for name, paths in FACILITY_ATTRIBUTES.items()
        ),
        "extracted_at",
        "loaded_at",
        "content_hash",
    )


def parse_ranks(raw: DataFrame) -> DataFrame:
    """Return one row per review in a search response, with its rank position. Does not deduplicate."""
    objects = with_json_fields(
        extract_payload_objects(raw, SERP_RELEVANCE), RANK_FIELDS
    )
    ranks = objects.withColumns(
        {
            "facility_id": rank_facility_id(),
            "review_id": _id_or_hash(RANK_FIELDS["review_id"]),
            "rank_position": col("element_no"),
            "review_text": first_scalar(*RANK_FIELDS["review_text"]),
            "author_name": first_scalar(*RANK_FIELDS["author_name"]),
            "rating": parsed_rating(),
            "request_url": first_scalar("request.url"),
            "zone_name": first_scalar("request.zone"),
            "raw_rank_json": col("object_json"),
        }
    )
    return ranks.filter("facility_id IS NOT NULL").selectExpr(*STAGED_RANKS.all_columns)


def with_json_fields(
    objects: DataFrame, field_paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract each JSON path from ``element`` into a column. ``inline`` is a generator, so the JSON is parsed only once."""
    return objects.select(
        "*", inline(array(read_paths(col("element"), chain(*field_paths.values()))))
    )


def review_facility_id() -> Column:
    """Return the facility ID of a fetched review."""
    return first_non_empty(*REVIEW_FIELDS["facility_id"])


def rank_facility_id() -> Column:
    """Return the facility ID of a ranked review. IDs from the item or the request take precedence over URLs."""
    return first_non_empty(*FACILITY_IDS, "request.facility_id", "url", "request.url")


def parsed_rating() -> Column:
    """Return the first rating that parses as an integer. Values such as ``4.0`` and ``4/5`` are ignored."""
    return coalesce(
        *(parse_integer(first_scalar(path)) for path in REVIEW_FIELDS["rating"])
    )


def parsed_review_date() -> Column:
    """Parse the review date. The primary field must be date-only; fallback fields may include a time."""
    date_text, *fallback_texts = (
        first_scalar(path) for path in REVIEW_FIELDS["review_date"]
    )
    return coalesce(
        parse_date(date_text),
        *(parse_date(substring(text, 1, _ISO_DATE_LENGTH)) for text in fallback_texts),
    )


def _id_or_hash(paths: Sequence[str]) -> Column:
    return coalesce(first_non_empty(*paths), "content_hash")
