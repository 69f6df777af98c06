"""Build and parse the JSON envelope used to land a search response together with its request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, to_json, when

from placemart.functions.json_text import (
    to_compact_json,
    first_non_empty,
    first_scalar,
    json_string,
    read_paths,
    string_value,
    tag_strings,
)
from placemart.functions.text import empty_to_null, strip_bom
from placemart.operators.payloads import REQUEST_PATHS, filter_by_kind, with_document
from placemart.operators.relational import with_column_evaluated_once
from placemart.tables import SERP_RELEVANCE

DEFAULT_ZONE = "serp_api2"


def wrap_responses(responses: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add an ``envelope`` column built from ``url``, ``facility_id`` and ``response_json``.

    A null or empty facility id falls back to the request URL.
    """
    with_facility_id = responses.withColumn(
        "facility_id", coalesce(empty_to_null("facility_id"), "url")
    )
    request = to_json(struct("url", lit(zone).alias("zone"), "facility_id"))
    envelope = concat(
        lit('{"request":'), request, lit(',"response":'), "response_json", lit("}")
    )
    return with_facility_id.withColumn("envelope", envelope)


def unwrap_responses(raw: DataFrame) -> DataFrame:
    """Parse stored envelopes into ``url``, ``facility_id`` and ``response_json``.

    Envelopes missing a URL or a response are dropped.
    """
    documents = with_document(filter_by_kind(raw, SERP_RELEVANCE))
    parsed = with_column_evaluated_once(
        documents, "parts", read_paths(col("document"), [*REQUEST_PATHS, "response"])
    )
    scalar = first_scalar("parts.response")
    # Only scalar responses are re-parsed, to distinguish the string "404" from the number 404.
    text = string_value(
        read_paths(tag_strings(strip_bom(col("raw_payload"))), ["response"])["response"]
    )
    response_json = (
        when(scalar.isNull(), to_compact_json(col("parts.response")))
        .when(text.isNotNull(), json_string(scalar))
        .otherwise(scalar)
    )
    responses = parsed.filter("parts.response IS NOT NULL").select(
        "raw_object_uri",
        "extracted_at",
        first_non_empty("parts.request.url").alias("url"),
        first_scalar("parts.request.facility_id").alias("facility_id"),
        response_json.alias("response_json"),
    )
    return responses.filter("url IS NOT NULL")
