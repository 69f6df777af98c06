"""Relevance job: select the facilities to search for, then export recent reviews and their ranks."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placemart.operators.targets import (
    filter_recent_reviews,
    enrich_reviews_with_relevance,
    select_search_targets,
)
from placemart.parameters import require_positive
from placemart.plans.refresh import refresh
from placemart.session import run_in_parallel
from placemart.sources.outputs import (
    get_current_output_path,
    export_csv,
    validate_export_destination,
    write_json,
)
from placemart.sources.warehouse import Warehouse
from placemart.tables import DIM_FACILITIES, FACT_RANKS, FACT_REVIEWS, STAGED_REVIEWS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TargetList:
    """The targets of one search run and their JSON output directory."""

    targets: DataFrame
    count: int
    row_limit: int | None
    location: str


@dataclass(frozen=True)
class RelevanceRun:
    """The result of a relevance run. ``exports`` maps each exported mart to the path pattern of its shards."""

    reviews: DataFrame
    target_list: TargetList
    exports: dict[str, str]


def write_targets(
    targets: DataFrame, destination: str, row_limit: int | None = None
) -> TargetList:
    """Write the output of ``select_search_targets`` as JSON in priority order, and log the target count."""
    target_list = TargetList(
        targets, targets.count(), row_limit, write_json(targets, destination)
    )
    log.info(
        "%d targets (limit: %s) written to %s",
        target_list.count,
        row_limit,
        target_list.location,
    )
    return target_list


def read_targets(spark: SparkSession, destination: str) -> DataFrame:
    """Read the targets, or ranking items from intake lists, most recently written to ``destination``."""
    return spark.read.schema("index bigint, facility_id string, url string").json(
        get_current_output_path(spark, destination)
    )


def plan_searches(
    warehouse: Warehouse,
    destination: str,
    as_of: date,
    days_back: int,
    row_limit: int | None = None,
) -> TargetList:
    """Select search targets from the stored marts and write them to ``destination``."""
    require_positive(days_back=days_back, row_limit=row_limit)
    recent_reviews = filter_recent_reviews(
        warehouse.read(FACT_REVIEWS), as_of, days_back
    )
    targets = select_search_targets(
        recent_reviews,
        warehouse.read(DIM_FACILITIES),
        warehouse.read_stored(STAGED_REVIEWS),
        row_limit,
    )
    return write_targets(targets, destination, row_limit)


def run_relevance(
    warehouse: Warehouse,
    output_dir: str,
    as_of: date,
    days_back: int,
    rank_limit: int,
    row_limit: int | None = None,
) -> RelevanceRun:
    """Rebuild the marts with ``rank_limit``, write the targets, and export both fact tables under ``output_dir``."""
    require_positive(days_back=days_back, rank_limit=rank_limit, row_limit=row_limit)
    for mart in (FACT_REVIEWS, FACT_RANKS):
        validate_export_destination(warehouse.spark, f"{output_dir}/{mart.name}.csv")
    refresh(warehouse, rank_limit=rank_limit)
    reviews = warehouse.read(FACT_REVIEWS)
    ranks = warehouse.read(FACT_RANKS)
    target_list, review_export, rank_export = run_in_parallel(
        warehouse.spark,
        lambda: plan_searches(
            warehouse, f"{output_dir}/targets.json", as_of, days_back, row_limit
        ),
        lambda: export_csv(
            reviews, FACT_REVIEWS.name, f"{output_dir}/{FACT_REVIEWS.name}.csv"
        ),
        lambda: export_csv(
            ranks, FACT_RANKS.name, f"{output_dir}/{FACT_RANKS.name}.csv"
        ),
    )
    exports = {FACT_REVIEWS.name: review_export, FACT_RANKS.name: rank_export}
    log.info("exports written to %s", exports)
    recent_reviews = filter_recent_reviews(reviews, as_of, days_back)
    ranked_reviews = enrich_reviews_with_relevance(
        recent_reviews, target_list.targets, warehouse.read(DIM_FACILITIES), ranks
    )
    return RelevanceRun(ranked_reviews, target_list, exports)
