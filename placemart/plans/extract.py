"""End-to-end paid extraction jobs: build requests, fetch, land and load the responses, and rebuild the marts.

Both jobs record every request in ``fetch_log``, including the reason for any failure. They are idempotent: a rerun
fetches only responses that have not landed, and produces the same marts.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from placemart.fetching.calls import (
    FAILED,
    LANDED,
    ingest_responses,
    log_outcomes,
    with_latest_status,
)
from placemart.fetching.snapshots import snapshot_payload
from placemart.functions.rules import OK
from placemart.operators.envelopes import DEFAULT_ZONE, wrap_responses
from placemart.operators.relational import union_all
from placemart.operators.request_items import (
    finalize_run_status,
    prevalidate_and_build_items,
)
from placemart.parameters import require_bucket, require_positive
from placemart.plans.ingest import append_new
from placemart.plans.refresh import finalize_ranks, refresh
from placemart.session import materialize_as_table, payload_splits
from placemart.sources.warehouse import Warehouse
from placemart.tables import REJECTED_RUNS, SERP_RELEVANCE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchConfig:
    """Response source and landing bucket. ``answer`` has the same interface as the ``placemart.fetching.recorded`` functions."""

    answer: Callable[[DataFrame], DataFrame]
    bucket_uri: str
    loaded_at: datetime | None = None

    def __post_init__(self):
        require_bucket(self.bucket_uri)


def run_extracts(
    warehouse: Warehouse,
    runs: DataFrame,
    files: DataFrame,
    fetch_config: FetchConfig,
    rebuild: bool = True,
) -> DataFrame:
    """Validate runs against their intake lists, and fetch one snapshot per item of each valid run.

    Rejected runs are appended to ``refused_runs``. Returns each item's outcome, with ``run_id`` and ``row_no``
    combined as its ``request_key``.
    """
    prevalidated_runs, items = prevalidate_and_build_items(runs, files)
    request_key = concat_ws("-", "run_id", "row_no").alias("request_key")
    requests = materialize_as_table(
        items.select(request_key, "run_id", "row_no", "dataset_kind", "item.url")
    )
    rejected_runs = finalize_run_status(prevalidated_runs, requests).filter(
        col("status") != OK
    )
    append_new(warehouse, REJECTED_RUNS, rejected_runs, REJECTED_RUNS.columns)
    outcomes = _fetch_pending(
        warehouse,
        requests,
        fetch_config,
        lambda df: df.withColumn("payload", snapshot_payload()),
    )
    if rebuild:
        refresh(warehouse)
    return outcomes


def run_searches(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    fetch_config: FetchConfig,
    rank_limit: int | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Fetch one search response per target and, if ``rank_limit`` is set, rebuild both rank tables.

    Each source provides targets with ``index``, ``facility_id`` and ``url`` columns. A target's ``request_key`` combines
    its ``run_id`` (or the source name if that column is absent) with its index. Returns each target's outcome.
    """
    require_positive(sources=len(sources), rank_limit=rank_limit)
    requests = materialize_as_table(
        union_all(
            _build_search_requests(name, targets) for name, targets in sources.items()
        )
    )
    log.info(
        "targets per source: %s",
        dict.fromkeys(sources, 0) | dict(requests.groupBy("source").count().collect()),
    )

    def with_payload(responses: DataFrame) -> DataFrame:
        envelopes = wrap_responses(
            responses.withColumn("response_json", col("answer")), zone
        )
        return envelopes.withColumnRenamed("envelope", "payload")

    outcomes = _fetch_pending(warehouse, requests, fetch_config, with_payload)
    if rank_limit is not None:
        finalize_ranks(warehouse, rank_limit)
    return outcomes.drop("dataset_kind", "snapshot_id")


def _build_search_requests(source: str, targets: DataFrame) -> DataFrame:
    key_prefix = col("run_id") if "run_id" in targets.columns else lit(source)
    metadata_columns = concat_ws("-", key_prefix, "index").alias("request_key"), lit(
        source
    ).alias("source")
    return targets.select(
        *metadata_columns,
        "index",
        "facility_id",
        "url",
        lit(SERP_RELEVANCE).alias("dataset_kind")
    )


def _fetch_pending(
    warehouse: Warehouse,
    requests: DataFrame,
    fetch_config: FetchConfig,
    with_payload: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    pending = (
        with_latest_status(warehouse, requests)
        .filter(~col("status").eqNullSafe(LANDED))
        .select(*requests.columns)
    )
    responses = with_payload(fetch_config.answer(pending)).withColumn(
        "source_run_id", col("request_key")
    )
    responses = materialize_as_table(responses.drop("answer", "response_json"))
    with payload_splits(warehouse.spark):
        outcomes = ingest_responses(
            warehouse, responses, fetch_config.bucket_uri, fetch_config.loaded_at
        )
        log_outcomes(
            warehouse,
            outcomes,
            when(col("object_name").isNotNull(), LANDED).otherwise(FAILED),
        )
    return with_latest_status(warehouse, requests).drop("entry_no")
