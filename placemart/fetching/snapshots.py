"""Fetch review and facility snapshots for intake runs that pass validation."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, to_json, when

from placemart.fetching.calls import (
    FAILED,
    LANDED,
    STARTED,
    CallLimits,
    call_in_batches,
    ingest_responses,
    log_outcomes,
    request_key,
    with_latest_status,
)
from placemart.fetching.service import (
    FAILED_STATES,
    MAX_WAIT_SECONDS,
    READY_STATES,
    ScrapeService,
)
from placemart.functions.json_text import json_string
from placemart.operators.request_items import prevalidate_and_build_items
from placemart.parameters import require_bucket, require_positive
from placemart.session import materialize
from placemart.sources.warehouse import Warehouse


def build_snapshot_requests(
    runs: DataFrame, files: DataFrame, records_per_batch: int = 50
) -> DataFrame:
    """Build one request per valid run and record batch, with its items as a JSON array in file order.

    Batches are assigned by record number, so their boundaries are stable when a run restarts from a later row.
    """
    require_positive(records_per_batch=records_per_batch)
    _, items = prevalidate_and_build_items(runs, files)
    items = items.withColumn("item", to_json("item", {"ignoreNullFields": "true"}))
    batch_no = expr(f"(row_no - 1) div {records_per_batch} + 1 AS batch_no")
    batches = items.groupBy("run_id", "dataset_kind", batch_no).agg(
        count("*").alias("item_count"),
        expr(
            "concat('[', array_join(sort_array(collect_list(struct(row_no, item))).item, ','), ']') AS items_json"
        ),
    )
    return batches.withColumn(
        "request_key", request_key("run_id", "batch_no", "items_json")
    )


def fetch_snapshots(
    warehouse: Warehouse,
    requests: DataFrame,
    service: ScrapeService,
    bucket_uri: str,
    limits: CallLimits = CallLimits(),
    max_wait_seconds: float = MAX_WAIT_SECONDS,
    poll_seconds: float = 15,
) -> DataFrame:
    """Start, poll and ingest a snapshot for each request from ``build_snapshot_requests``; return their statuses.

    Each batch of requests is ingested before the next starts, and its snapshot ids are logged before
    polling. A rerun therefore skips landed requests, resumes polling started ones, and incurs new charges
    only for failed ones.
    """
    require_bucket(bucket_uri)
    if max_wait_seconds < 0 or poll_seconds <= 0:
        raise ValueError(
            "max_wait_seconds must not be negative, and poll_seconds must be positive"
        )
    requests = materialize(requests)

    def start_snapshot(request: dict) -> str:
        return service.start_snapshot(
            request["request_key"], request["dataset_kind"], request["items_json"]
        )

    def poll_and_download(request: dict) -> str | None:
        deadline = time.monotonic() + max_wait_seconds
        while (
            state := service.snapshot_state(request["snapshot_id"])
        ) not in READY_STATES + FAILED_STATES:
            if time.monotonic() >= deadline:
                raise TimeoutError(f"the snapshot is still {state}")
            time.sleep(poll_seconds)
        return (
            service.download_snapshot(request["snapshot_id"])
            if state in READY_STATES
            else None
        )

    def await_and_ingest(started_requests: DataFrame) -> None:
        for batch in call_in_batches(
            started_requests.drop("items_json"), poll_and_download, limits
        ):
            _land_snapshots(warehouse, batch, bucket_uri)

    progress = with_latest_status(warehouse, requests)
    status = col("status")
    is_accepted = col("snapshot_id").isNotNull()
    await_and_ingest(progress.filter(status == STARTED))
    for batch in call_in_batches(
        progress.filter(status.isNull() | (status == FAILED)), start_snapshot, limits
    ):
        submitted = batch.withColumn("snapshot_id", col("answer"))
        log_outcomes(warehouse, submitted, when(is_accepted, STARTED).otherwise(FAILED))
        await_and_ingest(submitted.filter(is_accepted))

    outcome_columns = ("status", "snapshot_id", "object_name", "error")
    return with_latest_status(warehouse, requests).select(
        "run_id", "batch_no", "dataset_kind", "item_count", *outcome_columns
    )


def snapshot_payload() -> Column:
    """Build the JSON payload to ingest from ``snapshot_id`` and the downloaded ``answer``."""
    return concat(
        lit('{"snapshot_id":'),
        json_string(col("snapshot_id")),
        lit(',"data":'),
        "answer",
        lit("}"),
    )


def _land_snapshots(warehouse: Warehouse, batch: DataFrame, bucket_uri: str) -> None:
    """Ingest and log snapshots. Those with polling or download errors are already billed, so they stay ``STARTED``."""
    responses = batch.withColumns(
        {
            "payload": snapshot_payload(),
            "source_run_id": col("run_id").cast("string"),
            "broke_off": col("error").isNotNull(),
            "error": coalesce(
                "error",
                when(col("answer").isNull(), "the service gave the snapshot up"),
            ),
        }
    )
    status = (
        when(col("object_name").isNotNull(), LANDED)
        .when(col("broke_off"), STARTED)
        .otherwise(FAILED)
    )
    log_outcomes(warehouse, ingest_responses(warehouse, responses, bucket_uri), status)
