"""Staging and mart DataFrames derived directly from the raw input tables, without being persisted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placemart.operators import marts, staging
from placemart.operators.payloads import extract_payload_objects
from placemart.sources.inputs import read_input
from placemart.tables import (
    FACILITIES,
    RAW_FACILITIES,
    RAW_REVIEWS,
    RAW_SERP_RESPONSES,
    REVIEWS,
)


def payload_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON object in the review and facility payload arrays."""
    review_objects = extract_payload_objects(
        read_input(spark, data_dir, RAW_REVIEWS), REVIEWS
    )
    return review_objects.unionByName(
        extract_payload_objects(read_input(spark, data_dir, RAW_FACILITIES), FACILITIES)
    )


def review_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched review record, before deduplication."""
    return staging.parse_reviews(read_input(spark, data_dir, RAW_REVIEWS))


def facility_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched facility record, before deduplication."""
    return staging.parse_facilities(read_input(spark, data_dir, RAW_FACILITIES))


def rank_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review in every search response."""
    return staging.parse_ranks(read_input(spark, data_dir, RAW_SERP_RESPONSES))


def reviews(
    spark: SparkSession, data_dir: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Return the review fact. If ``only`` is given, select just the key and those columns."""
    return marts.fact_reviews(review_sightings(spark, data_dir), only)


def facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility dimension."""
    return marts.facilities_from_raw(read_input(spark, data_dir, RAW_FACILITIES))


def load_ranks(
    spark: SparkSession,
    data_dir: str,
    rank_limit: int | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rank fact up to ``rank_limit``. If ``only`` is given, select the key, position and those columns."""
    return marts.fact_ranks(rank_sightings(spark, data_dir), only).filter(
        marts.within_rank_limit(rank_limit)
    )
