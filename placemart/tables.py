"""Schemas and storage layouts for all input and warehouse tables."""

import re
from dataclasses import dataclass
from enum import Enum

# Placeholder that Spark uses in partition directory names for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partition(Enum):
    """A table's partition column, as a DDL name and type."""

    EXTRACTED_DATE = "extracted_date date"
    EXTRACTED_MONTH = "extracted_month date"
    REVIEW_DATE = "review_date date"
    REVIEW_MONTH = "review_month date"
    FACILITY_SHARD = "facility_shard int"

    @property
    def column(self) -> str:
        return self.value.split()[0]


@dataclass(frozen=True)
class Table:
    """A table's DDL schema and storage layout. Column types must not contain whitespace.

    ``bookkeeping`` defines internal metadata columns used by the jobs that maintain the table,
    for example as tie-breakers when merging a later batch. They are hidden from regular reads.
    """

    name: str
    schema: str
    partition: Partition | None = None
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    bookkeeping: str = ""

    @property
    def columns(self) -> list[str]:
        """Names of the columns declared in ``schema``."""
        return list(_fields(self.schema))

    @property
    def all_columns(self) -> list[str]:
        """Names of the declared and bookkeeping columns."""
        return list(_fields(self.schema, self.bookkeeping))

    @property
    def stored_fields(self) -> dict[str, str]:
        """Mapping of name to type for the declared, bookkeeping and partition columns."""
        return _fields(
            self.schema,
            self.bookkeeping,
            self.partition.value if self.partition else "",
        )


def _fields(*schemas: str) -> dict[str, str]:
    return dict(
        field.split()
        for schema in schemas
        if schema
        for field in re.split(r",\s", schema)
    )


# Inputs.

EXTRACT_FILES = Table(
    "extract_files",
    "source_file string, source_run_id string, dataset_kind string, extracted_at timestamp, file_bytes binary",
)
BUCKET_OBJECTS = Table(
    "bucket_objects", "object_uri string, object_bytes binary, written_at timestamp"
)
REPLAY_REQUESTS = Table(
    "replay_requests",
    "replay_id bigint, raw_uri string, manifest_uri string, requested_at timestamp",
)
INTAKE_FILES = Table("intake_files", "csv_path string, csv_text string")
INTAKE_RUNS = Table(
    "intake_runs",
    """run_id bigint, csv_path string, workflow_type string, skip_column string, start_row bigint,
    row_limit bigint, start_from_batch bigint, rows_per_batch bigint, days_back bigint, search_query string""",
)
LEGACY_REVIEWS = Table(
    "legacy_reviews",
    "review_id string, facility_id string, rating string, review_text string, review_date string, csv_path string",
)
LEGACY_FACILITIES = Table(
    "legacy_facilities",
    "facility_id string, facility_name string, address string, google_map_url string, csv_path string",
)
JOB_REQUESTS = Table(
    "job_requests",
    "request_id bigint, request_body string, requested_by string, created_at timestamp",
)
RELEASE_EVIDENCE = Table(
    "release_evidence",
    "evidence_id bigint, evidence_json string, submitted_at timestamp",
)
SNAPSHOT_REPLIES = Table(
    "snapshot_replies",
    """reply_id bigint, url string, recorded_at timestamp, trigger_status bigint, snapshot_id string,
    polls array<struct<after_seconds:bigint,status:string>>, download_status bigint, download_body string""",
)
SERP_REPLIES = Table(
    "serp_replies",
    "reply_id bigint, url string, recorded_at timestamp, zone_name string, http_status bigint, body string",
)

# Landed files and their manifests. Stored as rows because a billion small files cost more to list than to read.

LANDED_OBJECTS = Table(
    "landed_objects",
    BUCKET_OBJECTS.schema,
    Partition.EXTRACTED_MONTH,
    cluster_by=("object_uri",),
)

# Raw layer: one table per dataset kind, with one row per load of a landed object. The origin column
# identifies the source file or manifest.

REVIEWS = "reviews"
FACILITIES = "facilities"
SERP_RELEVANCE = "serp_relevance"


def _raw_table(name: str) -> Table:
    return Table(
        name,
        """source_run_id string, raw_object_uri string, raw_payload string, source_system string,
        extracted_at timestamp, loaded_at timestamp, payload_sha256 string, dataset_kind string""",
        Partition.EXTRACTED_DATE,
        cluster_by=("source_run_id", "dataset_kind"),
        bookkeeping="origin string",
    )


RAW_REVIEWS = _raw_table("raw_reviews")
RAW_FACILITIES = _raw_table("raw_facilities")
RAW_SERP_RESPONSES = _raw_table("raw_serp_responses")
RAW_TABLES = {
    REVIEWS: RAW_REVIEWS,
    FACILITIES: RAW_FACILITIES,
    SERP_RELEVANCE: RAW_SERP_RESPONSES,
}

# Staging layer: one row per occurrence of a review, before deduplication.

STAGED_REVIEWS = Table(
    "raw_reviews_parsed",
    """source_run_id string, raw_object_uri string, payload_sha256 string, element_no bigint, review_id string,
    facility_id string, rating bigint, review_text string, review_date date, extracted_at timestamp,
    loaded_at timestamp, raw_review_json string""",
    Partition.EXTRACTED_DATE,
    cluster_by=("facility_id", "review_id"),
    bookkeeping="content_hash string, review_url string",
)
STAGED_RANKS = Table(
    "raw_serp_relevance_parsed",
    """facility_id string, review_id string, rank_position bigint, rank_source string, review_text string,
    author_name string, rating bigint, request_url string, zone_name string, extracted_at timestamp,
    loaded_at timestamp, source_run_id string, raw_object_uri string, payload_sha256 string, raw_rank_json string""",
    Partition.EXTRACTED_DATE,
    cluster_by=("facility_id", "review_id"),
    bookkeeping="content_hash string",
)

# Marts.

DIM_FACILITIES = Table(
    "dim_facilities",
    """facility_id string, facility_type string, facility_name string, address string, google_map_url string,
    fid string, first_seen_at timestamp, updated_at timestamp""",
    Partition.FACILITY_SHARD,
    cluster_by=("facility_type", "facility_id"),
    key=("facility_id",),
    bookkeeping="""extracted_at timestamp, loaded_at timestamp, source_run_id string, raw_object_uri string,
    element_no bigint, content_hash string""",
)
FACT_REVIEWS = Table(
    "fact_reviews",
    """review_id string, facility_id string, rating bigint, review_text string, review_date date,
    extracted_at timestamp, loaded_at timestamp""",
    Partition.REVIEW_DATE,
    cluster_by=("facility_id", "review_id"),
    key=("facility_id", "review_id"),
    bookkeeping="source_run_id string, raw_object_uri string, element_no bigint, content_hash string",
)


def _rank_table(name: str) -> Table:
    return Table(
        name,
        """facility_id string, review_id string, rank_position bigint, rank_source string, review_text string,
        author_name string, rating bigint, extracted_at timestamp, loaded_at timestamp""",
        Partition.FACILITY_SHARD,
        cluster_by=("facility_id", "review_id"),
        key=("facility_id", "review_id", "rank_source"),
        bookkeeping="source_run_id string, raw_object_uri string, content_hash string",
    )


FACT_RANKS = _rank_table("fact_review_relevance_ranks")
# Latest ranks that exceed the rank limit. Retained so a late-arriving older response cannot reinsert a review.
RANKS_BEYOND_LIMIT = _rank_table("ranks_beyond_limit")

MARTS = {table.name: table for table in (DIM_FACILITIES, FACT_REVIEWS, FACT_RANKS)}


def get_mart(name: str) -> Table:
    """Look up a mart by name. Raw and staging tables are not available for export or audit."""
    if name not in MARTS:
        raise ValueError(f"{name!r} is not a mart; choose from {', '.join(MARTS)}")
    return MARTS[name]


# Quarantine: input that was rejected or produced no rows, with the reason.

REJECTED_FILES = Table(
    "refused_files",
    f"{EXTRACT_FILES.schema}, status string",
    cluster_by=("source_file",),
)
REJECTED_MANIFESTS = Table(
    "refused_manifests",
    "manifest_uri string, status string",
    cluster_by=("manifest_uri",),
)
REJECTED_RUNS = Table(
    "refused_runs", "run_id bigint, status string", cluster_by=("run_id",)
)
UNPARSED_PAYLOADS = Table(
    "unparsed_payloads",
    f"raw_table string, {RAW_REVIEWS.schema}, outcome string",
    cluster_by=("raw_object_uri",),
)
DROPPED_ELEMENTS = Table(
    "dropped_elements",
    "raw_table string, raw_object_uri string, extracted_at timestamp, element_no bigint, reason string",
    cluster_by=("raw_object_uri", "element_no"),
)
