"""Extract the JSON array from a raw payload and explode it into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, sha2, when

from placemart.functions.json_text import (
    to_compact_json,
    is_json,
    starts_with_bracket,
    read_paths,
    mark_ambiguous_values,
)
from placemart.functions.text import strip_bom
from placemart.operators.relational import with_column_evaluated_once
from placemart.tables import SERP_RELEVANCE

# Candidate paths to a search response's ranked list, in priority order. If none matches, fall back to
# the response itself, which may be an array.
RANK_LIST_PATHS = (
    "response.reviews",
    "response.place.reviews",
    "response.organic",
    "response.results",
    "response.data",
)
WHOLE_RESPONSE = "response"
REQUEST_PATHS = ("request.url", "request.zone", "request.facility_id")


def filter_by_kind(raw: DataFrame, dataset_kind: str) -> DataFrame:
    """Filter raw rows to one dataset kind."""
    return raw.filter(col("dataset_kind") == dataset_kind)


def with_document(raw: DataFrame) -> DataFrame:
    """Add ``document``: the payload with ambiguous values marked, or null if it is not a single strict JSON value."""
    text = col("document")
    without_bom = raw.withColumn("document", strip_bom(col("raw_payload")))
    return without_bom.withColumn(
        "document", when(is_json(text), mark_ambiguous_values(text))
    )


def with_elements(raw: DataFrame, dataset_kind: str) -> DataFrame:
    """Add ``document`` and ``elements``, the payload's array (null if there is none).

    Search responses also get ``request`` and ``rank_source``, the path at which the array was found.
    """
    documents = with_document(raw)
    return (
        _with_rank_list(documents)
        if dataset_kind == SERP_RELEVANCE
        else _with_data_list(documents)
    )


def _with_data_list(documents: DataFrame) -> DataFrame:
    document = col("document")
    wrapped = when(
        starts_with_bracket(document, "["), concat(lit('{"data":'), document, lit("}"))
    ).otherwise(document)
    return documents.withColumn(
        "elements", read_paths(wrapped, arrays=["data"])["data"]
    )


def _with_rank_list(documents: DataFrame) -> DataFrame:
    document = col("document")
    parsed = with_column_evaluated_once(
        documents, "envelope", read_paths(document, REQUEST_PATHS, RANK_LIST_PATHS)
    )
    arrays_by_path = {path: col(f"envelope.{path}") for path in RANK_LIST_PATHS}
    source_paths = (
        when(array.isNotNull(), path) for path, array in arrays_by_path.items()
    )
    return parsed.withColumns(
        {
            "elements": coalesce(
                *arrays_by_path.values(),
                read_paths(document, arrays=[WHOLE_RESPONSE])[WHOLE_RESPONSE],
            ),
            "rank_source": coalesce(*source_paths, lit(WHOLE_RESPONSE)),
            "request": col("envelope.request"),
        }
    ).drop("envelope")


def explode_elements(payloads: DataFrame) -> DataFrame:
    """Return one row per ``element`` with a 1-based ``element_no``. Both are null for an empty or null array.

    The outer explode also prevents Catalyst from reparsing each payload just to check for an empty array.
    """
    exploded = payloads.selectExpr(
        "*", "posexplode_outer(elements) AS (element_no, element)"
    )
    return exploded.withColumn("element_no", expr("element_no + 1L")).drop("elements")


def is_object(element: Column) -> Column:
    """Check whether an array element is a JSON object."""
    return element.startswith("{")


def extract_payload_objects(raw: DataFrame, dataset_kind: str) -> DataFrame:
    """Return one row per JSON object in the payload arrays of a dataset kind, without a shuffle.

    ``element`` is the object with ambiguous values marked, ``object_json`` its canonical JSON and ``content_hash``
    the SHA-256 of that JSON. Unparseable payloads produce no rows; ``coverage`` accounts for them.
    """
    payloads = with_elements(filter_by_kind(raw, dataset_kind), dataset_kind).drop(
        "raw_payload", "document"
    )
    objects = explode_elements(payloads).filter(is_object(col("element")))
    serialized = objects.withColumn("object_json", to_compact_json(col("element")))
    return serialized.withColumn("content_hash", sha2("object_json", 256))
