"""Fetch one search response per relevance target."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from placemart.fetching.calls import (
    FAILED,
    LANDED,
    CallLimits,
    call_in_batches,
    ingest_responses,
    log_outcomes,
    request_key,
    with_latest_status,
)
from placemart.fetching.service import ScrapeService
from placemart.functions.json_text import is_json, json_string
from placemart.operators.envelopes import DEFAULT_ZONE, wrap_responses
from placemart.parameters import require_bucket
from placemart.session import materialize
from placemart.sources.warehouse import Warehouse
from placemart.tables import SERP_RELEVANCE


def fetch_searches(
    warehouse: Warehouse,
    targets: DataFrame,
    service: ScrapeService,
    source_run_id: str,
    bucket_uri: str,
    zone: str = DEFAULT_ZONE,
    pace: CallLimits = CallLimits(),
) -> DataFrame:
    """Fetch and ingest a search response for each target (``index``, ``facility_id``, ``url``).

    Returns the outcome for every target. Rerunning with the same ``source_run_id`` fetches only the
    targets that have not landed.
    """
    require_bucket(bucket_uri)
    if not any(character.isalnum() for character in source_run_id):
        raise ValueError(
            "source_run_id needs a letter or a number, or no response could be landed"
        )
    run_targets = targets.withColumns(
        {"source_run_id": lit(source_run_id), "dataset_kind": lit(SERP_RELEVANCE)}
    )
    requests = materialize(
        run_targets.withColumn(
            "request_key", request_key("source_run_id", "facility_id", "url")
        )
    )

    def search(request: dict) -> str:
        return service.search(request["request_key"], zone, request["url"])

    pending = with_latest_status(warehouse, requests.drop("index").distinct()).filter(
        ~col("status").eqNullSafe(LANDED)
    )
    for batch in call_in_batches(pending, search, pace):
        body = col("answer")
        # Non-JSON responses, such as error pages, are still billed, so preserve them as JSON strings.
        response_json = when(is_json(body), body).when(
            body.isNotNull(), json_string(body)
        )
        envelopes = wrap_responses(
            batch.withColumn("response_json", response_json), zone
        )
        outcomes = ingest_responses(
            warehouse, envelopes.withColumnRenamed("envelope", "payload"), bucket_uri
        )
        log_outcomes(
            warehouse,
            outcomes,
            when(col("object_name").isNotNull(), LANDED).otherwise(FAILED),
        )
    return with_latest_status(warehouse, requests).select(
        "index", "facility_id", "url", "status", "object_name", "error"
    )
