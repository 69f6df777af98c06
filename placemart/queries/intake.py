"""Build validated request items from manually maintained facility lists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from placemart.fetching.snapshots import build_snapshot_requests
from placemart.operators import intake, request_items
from placemart.plans.intake import validate_runs, write_items
from placemart.queries import defaults, views
from placemart.session import new_scratch_path
from placemart.sources.inputs import read_input
from placemart.tables import INTAKE_FILES, INTAKE_RUNS


def read_intake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every intake list record with its header, numbered in file order."""
    return intake.explode_list_records(
        intake.open_lists(read_input(spark, data_dir, INTAKE_FILES))
    )


def select_intake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in each run's row range, flagging those that are skipped."""
    runs, files = _read_runs_and_files(spark, data_dir)
    lists = intake.open_referenced_lists(runs, files)
    selected = intake.select_records(intake.with_ranges(runs, lists), lists)
    return selected.select("run_id", "row_no", "csv_path", "skipped")


def build_review_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review requests for all review runs."""
    return write_items(
        request_items.review_items(*_read_runs_and_files(spark, data_dir)),
        "row_no",
        new_scratch_path(spark),
    )


def build_facility_search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the map search requests for all facility runs."""
    items = request_items.facility_search_items(*_read_runs_and_files(spark, data_dir))
    return write_items(items, "row_no", new_scratch_path(spark))


def build_serp_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranking requests for all relevance runs."""
    items = request_items.rank_search_items(*_read_runs_and_files(spark, data_dir))
    return write_items(items, "index", new_scratch_path(spark))


def plan_snapshot_requests(
    spark: SparkSession, data_dir: str, records_per_batch: int = 50
) -> DataFrame:
    """Return the paid requests that valid runs would send, including request bodies, as a dry run for approval."""
    return build_snapshot_requests(
        *_read_runs_and_files(spark, data_dir), records_per_batch
    )


def validate_intake_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each planned run against its list, and count the rows and items that it would send."""
    return validate_runs(
        *_read_runs_and_files(spark, data_dir), new_scratch_path(spark)
    )


def intake_crawl_coverage(
    spark: SparkSession, data_dir: str, stale_before: datetime = defaults.STALE_BEFORE
) -> DataFrame:
    """Count each review run's requests for new, stale and fresh facilities, and its duplicate paid requests."""
    items = request_items.review_items(*_read_runs_and_files(spark, data_dir))
    # Deduplication keeps each review's latest fetch, so skipping it does not change a facility's last fetch time.
    return request_items.compute_crawl_coverage(
        items, views.review_sightings(spark, data_dir), stale_before
    )


def _read_runs_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, INTAKE_RUNS), read_input(
        spark, data_dir, INTAKE_FILES
    )
