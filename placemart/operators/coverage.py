"""Track every raw row and list element so that no data is silently dropped between raw and staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)

from placemart.functions.json_text import first_scalar_or_json
from placemart.functions.rules import first_failure
from placemart.functions.times import utc_date
from placemart.operators.payloads import (
    explode_elements,
    is_object,
    extract_payload_objects,
    with_elements,
)
from placemart.operators.staging import (
    REVIEW_FIELDS,
    parsed_rating,
    parsed_review_date,
    rank_facility_id,
    review_facility_id,
    with_json_fields,
)
from placemart.tables import DROPPED_ELEMENTS, FACILITIES, RAW_TABLES, REVIEWS

PARSED = "parsed"


def trace_payloads(raw: DataFrame, kind: str) -> DataFrame:
    """Parse a raw table with the staging logic, retaining the records that staging drops.

    Each raw row yields one row for its first element (or a placeholder if it has none), plus one for each
    subsequent dropped element. ``outcome`` is the payload's parse status and ``reason`` is the element's
    drop reason, if any. ``unparsed`` holds the full raw row when it yields no elements.
    """
    table = RAW_TABLES[kind]
    outcome = first_failure(
        ("other_kind", col("dataset_kind") == kind),
        ("no_payload", col("raw_payload") != ""),
        ("not_json", col("document").isNotNull()),
        ("no_list", col("elements").isNotNull()),
        ("empty_list", size("elements") > 0),
        otherwise=PARSED,
    )
    is_parsed = col("outcome") == PARSED
    classified = with_elements(raw, kind).withColumn("outcome", outcome)
    payloads = classified.withColumns(
        {
            "elements": when(is_parsed, col("elements")),
            "list_size": when(is_parsed, size("elements")).otherwise(0),
            "unparsed": when(~is_parsed, struct(*table.columns)),
        }
    )
    elements = explode_elements(payloads).withColumn(
        "element", when(is_object(col("element")), col("element"))
    )
    if kind == FACILITIES:
        has_facility = lit(True)
    else:
        elements = with_json_fields(
            elements, {"facility_id": REVIEW_FIELDS["facility_id"]}
        )
        has_facility = (
            review_facility_id() if kind == REVIEWS else rank_facility_id()
        ).isNotNull()
    drop_reason = first_failure(
        ("not_object", col("element").isNotNull()),
        ("no_facility_id", has_facility),
        otherwise=None,
    )
    trace = elements.select(
        lit(table.name).alias("raw_table"),
        "raw_object_uri",
        "extracted_at",
        "outcome",
        "unparsed",
        "list_size",
        "element_no",
        expr("coalesce(element_no, 1) = 1 AS is_first"),
        when(is_parsed, drop_reason).alias("reason"),
    )
    return trace.filter("is_first OR reason IS NOT NULL")


def compute_daily_coverage(trace: DataFrame) -> DataFrame:
    """Count raw rows, list elements and staged rows by raw table, extraction date and outcome."""
    element_count = expr("sum(if(is_first, list_size, 0))")
    return trace.groupBy(
        "raw_table", utc_date("extracted_at").alias("extracted_date"), "outcome"
    ).agg(
        count_if("is_first").alias("payload_count"),
        element_count.alias("element_count"),
        (element_count - count("reason")).alias("staged_count"),
    )


def get_unparsed_payloads(trace: DataFrame) -> DataFrame:
    """Return the full raw rows that yield no elements, with their ``outcome``."""
    return trace.filter(col("outcome") != PARSED).select(
        "raw_table", "unparsed.*", "outcome"
    )


def get_dropped_elements(trace: DataFrame) -> DataFrame:
    """Return the location and drop ``reason`` of each list element that yields no staged row."""
    return trace.filter("reason IS NOT NULL").select(*DROPPED_ELEMENTS.columns)


def profile_unparseable_values(raw: DataFrame) -> DataFrame:
    """Profile the review ratings and dates that are present in the source but parse to null, grouped by ``shape``.

    ``shape`` replaces each run of digits with 9, so ``3 weeks ago`` and ``12 weeks ago`` are grouped together.
    Objects and arrays are serialized as compact JSON.
    """

    def capture_failure(field: str, parsed: Column) -> Column:
        raw_value = first_scalar_or_json(*REVIEW_FIELDS[field])
        return struct(
            lit(field).alias("field"), when(parsed.isNull(), raw_value).alias("written")
        )

    objects = with_json_fields(extract_payload_objects(raw, REVIEWS), REVIEW_FIELDS)
    failures = array(
        capture_failure("rating", parsed_rating()),
        capture_failure("review_date", parsed_review_date()),
    )
    unparseable = objects.select("extracted_at", inline(failures)).filter(
        "written IS NOT NULL"
    )
    return unparseable.groupBy(
        "field", regexp_replace("written", r"\d+", "9").alias("shape")
    ).agg(
        count("*").alias("object_count"),
        F.min("written").alias("example"),
        F.min("extracted_at").alias("first_seen_at"),
        F.max("extracted_at").alias("last_seen_at"),
    )
