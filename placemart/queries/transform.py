"""Full rebuilds of the staging tables and marts from raw payloads."""

from pyspark.sql import DataFrame, SparkSession

from placemart.plans import refresh
from placemart.queries import defaults, views
from placemart.sources.inputs import create_scratch_warehouse
from placemart.tables import (
    DIM_FACILITIES,
    FACT_RANKS,
    FACT_REVIEWS,
    RAW_SERP_RESPONSES,
    RAW_TABLES,
    STAGED_RANKS,
    STAGED_REVIEWS,
    Table,
)


def split_payload_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per JSON object in the review and facility payloads, with its content hash."""
    lineage_cols = (
        "dataset_kind",
        "source_run_id",
        "raw_object_uri",
        "extracted_at",
        "loaded_at",
    )
    return views.payload_elements(spark, data_dir).select(
        *lineage_cols, "element_no", "content_hash"
    )


def parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review staging table: every fetched review, with typed columns and lineage."""
    return _write_and_read_back(STAGED_REVIEWS, views.review_sightings(spark, data_dir))


def parse_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every facility observation into typed columns, without deduplication."""
    return views.facility_sightings(spark, data_dir).drop("content_hash")


def parse_serp_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rank staging table: every review in a search response, with its position."""
    return _write_and_read_back(STAGED_RANKS, views.rank_sightings(spark, data_dir))


def build_fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review fact: the latest observation of each review."""
    return _write_and_read_back(FACT_REVIEWS, views.reviews(spark, data_dir))


def build_dim_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the facility dimension: latest attributes, first-seen time and last load time."""
    return _write_and_read_back(DIM_FACILITIES, views.facilities(spark, data_dir))


def build_fact_relevance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rank fact: the latest known rank of each review per result list, with no rank limit."""
    return _write_and_read_back(FACT_RANKS, views.load_ranks(spark, data_dir))


def finalize_relevance_ranks(
    spark: SparkSession, data_dir: str, rank_limit: int = defaults.RANK_LIMIT
) -> DataFrame:
    """Rebuild both rank tables, and return the rank fact filtered to ``rank_limit``."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW_SERP_RESPONSES)
    refresh.finalize_ranks(warehouse, rank_limit)
    return warehouse.read(FACT_RANKS)


def refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write both staging tables and the three marts, and return one summary row per table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *RAW_TABLES.values())
    refresh.refresh(warehouse)
    return refresh.describe_tables(warehouse)


def _write_and_read_back(table: Table, rows: DataFrame) -> DataFrame:
    warehouse = create_scratch_warehouse(rows.sparkSession)
    warehouse.replace(table, rows)
    return warehouse.read(table)
