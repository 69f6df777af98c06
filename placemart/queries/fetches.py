"""Paid API fetches and the pipelines that run them, replayed from recorded scraping service responses."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unhex

from placemart.fetching.recorded import recorded_searches, recorded_snapshots
from placemart.functions.rules import OK
from placemart.operators.changes import summarize_facility_changes
from placemart.operators.relational import skew_safe_join, union_all
from placemart.operators.request_items import rank_search_items
from placemart.plans.extract import FetchConfig, run_extracts, run_searches
from placemart.queries import defaults, relevance, views
from placemart.sources.inputs import read_input, create_scratch_warehouse
from placemart.sources.warehouse import Warehouse
from placemart.tables import (
    DIM_FACILITIES,
    FACT_RANKS,
    FACT_REVIEWS,
    INTAKE_FILES,
    INTAKE_RUNS,
    RAW_SERP_RESPONSES,
    RAW_TABLES,
    SERP_REPLIES,
    SNAPSHOT_REPLIES,
    Table,
)


def fetch_dataset_snapshots(
    spark: SparkSession, data_dir: str, loaded_at: datetime = defaults.LOADED_AT
) -> DataFrame:
    """Fetch, land and load a snapshot for each item of each valid run, and return every item's outcome."""
    fetch_config = _build_recorded_fetch_config(
        spark, data_dir, SNAPSHOT_REPLIES, recorded_snapshots, loaded_at
    )
    warehouse = create_scratch_warehouse(spark)
    return _with_payloads(
        warehouse,
        run_extracts(
            warehouse,
            *_read_runs_and_files(spark, data_dir),
            fetch_config,
            rebuild=False
        ),
    )


def fetch_serp_responses(
    spark: SparkSession, data_dir: str, loaded_at: datetime = defaults.LOADED_AT
) -> DataFrame:
    """Fetch, land and load a search response for each recently reviewed facility, and return every target's outcome."""
    fetch_config = _build_recorded_fetch_config(
        spark, data_dir, SERP_REPLIES, recorded_searches, loaded_at
    )
    warehouse = create_scratch_warehouse(spark)
    targets = relevance.build_serp_targets(spark, data_dir)
    return _with_payloads(
        warehouse, run_searches(warehouse, {"recent": targets}, fetch_config)
    )


def fetch_runs_to_marts(
    spark: SparkSession, data_dir: str, loaded_at: datetime = defaults.LOADED_AT
) -> DataFrame:
    """Run the extract pipeline from intake lists to rebuilt marts, and return a change summary per facility."""
    warehouse = create_scratch_warehouse(spark, data_dir, *RAW_TABLES.values())
    fetch_config = _build_recorded_fetch_config(
        spark, data_dir, SNAPSHOT_REPLIES, recorded_snapshots, loaded_at
    )
    run_extracts(warehouse, *_read_runs_and_files(spark, data_dir), fetch_config)
    previous_marts = views.facilities(spark, data_dir), views.reviews(spark, data_dir)
    return summarize_facility_changes(
        *previous_marts, warehouse.read(DIM_FACILITIES), warehouse.read(FACT_REVIEWS)
    )


def fetch_targets_to_ranks(
    spark: SparkSession,
    data_dir: str,
    rank_limit: int = defaults.RANK_LIMIT,
    loaded_at: datetime = defaults.LOADED_AT,
) -> DataFrame:
    """Run the relevance batch for recent reviews and facility lists, and return current and previous ranks."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW_SERP_RESPONSES)
    targets_by_source = {
        "recent": relevance.build_serp_targets(spark, data_dir),
        "lists": rank_search_items(*_read_runs_and_files(spark, data_dir)),
    }
    run_searches(
        warehouse,
        targets_by_source,
        _build_recorded_fetch_config(
            spark, data_dir, SERP_REPLIES, recorded_searches, loaded_at
        ),
        rank_limit,
    )
    previous_ranks = views.load_ranks(spark, data_dir, only=()).selectExpr(
        *FACT_RANKS.key, "rank_position AS previous_position"
    )
    ranks = warehouse.read(FACT_RANKS).join(
        previous_ranks, list(FACT_RANKS.key), "left"
    )
    return ranks.select(*FACT_RANKS.columns, "previous_position")


def _with_payloads(warehouse: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Add each request's loaded payload and a ``status`` column holding ``ok`` or the failure reason.

    Joins to the raw rows on request key, then to the payloads on checksum, so identical payloads are shuffled once.
    """
    raw_df = union_all(map(warehouse.read, RAW_TABLES.values()))
    raw_df = raw_df.withColumn("checksum", unhex("payload_sha256"))
    load_metadata = raw_df.selectExpr(
        "source_run_id AS request_key", "extracted_at", "checksum"
    )
    payloads = raw_df.selectExpr("checksum", "raw_payload AS payload").distinct()
    status_df = outcomes.withColumn("status", coalesce("error", lit(OK))).drop("error")
    return skew_safe_join(
        status_df.join(load_metadata, "request_key", "left"),
        payloads.hint("merge"),
        ["checksum"],
    ).drop("checksum")


def _build_recorded_fetch_config(
    spark: SparkSession,
    data_dir: str,
    replies: Table,
    answer: Callable,
    loaded_at: datetime,
) -> FetchConfig:
    return FetchConfig(
        partial(answer, read_input(spark, data_dir, replies)),
        defaults.BUCKET_URI,
        loaded_at,
    )


def _read_runs_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, INTAKE_RUNS), read_input(
        spark, data_dir, INTAKE_FILES
    )
