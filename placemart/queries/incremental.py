"""Incremental maintenance. Each merge builds a base table from the loads before a cutoff, then merges in the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placemart.functions.times import timestamp_literal
from placemart.operators import staging
from placemart.operators.changes import classify_merge_actions
from placemart.plans import incremental
from placemart.plans.upkeep import compact_raw
from placemart.queries import defaults
from placemart.sources.inputs import read_input, create_scratch_warehouse
from placemart.tables import (
    RAW_FACILITIES,
    RAW_REVIEWS,
    RAW_SERP_RESPONSES,
    STAGED_REVIEWS,
    Table,
)


def merge_fact_reviews(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.MERGE_CUTOFF
) -> DataFrame:
    """Return the merged review fact with each row's merge action."""
    mart = incremental.review_mart(create_scratch_warehouse(spark))
    return _merge_and_classify(
        mart, *_split_at_cutoff(spark, data_dir, RAW_REVIEWS, cutoff)
    )


def merge_dim_facilities(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.MERGE_CUTOFF
) -> DataFrame:
    """Return the merged facility dimension with each row's merge action."""
    mart = incremental.facility_mart(create_scratch_warehouse(spark))
    return _merge_and_classify(
        mart, *_split_at_cutoff(spark, data_dir, RAW_FACILITIES, cutoff)
    )


def merge_relevance_ranks(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = defaults.MERGE_CUTOFF,
    rank_limit: int = defaults.RANK_LIMIT,
) -> DataFrame:
    """Return the merged rank fact, including deleted rows, with each row's merge action."""
    mart = incremental.rank_mart(create_scratch_warehouse(spark), rank_limit)
    return _merge_and_classify(
        mart, *_split_at_cutoff(spark, data_dir, RAW_SERP_RESPONSES, cutoff)
    )


def restage_late_days(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.RESTAGE_CUTOFF
) -> DataFrame:
    """Overwrite daily staging partitions with loads at or after ``cutoff``, and return before and after row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW_REVIEWS)
    initial_loads, _ = _split_at_cutoff(spark, data_dir, RAW_REVIEWS, cutoff)
    warehouse.replace(STAGED_REVIEWS, staging.parse_reviews(initial_loads))
    return incremental.restage_days(warehouse, cutoff)


def compact_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the raw reviews, and return the original load count for each row."""
    return compact_raw(
        create_scratch_warehouse(spark, data_dir, RAW_REVIEWS), RAW_REVIEWS
    )


def _merge_and_classify(
    mart: incremental.IncrementalMart, initial_loads: DataFrame, new_loads: DataFrame
) -> DataFrame:
    mart.merge(initial_loads)
    base_df = mart.warehouse.read(mart.table)
    mart.merge(new_loads)
    return classify_merge_actions(base_df, mart.warehouse.read(mart.table), mart.table)


def _split_at_cutoff(
    spark: SparkSession, data_dir: str, table: Table, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    raw_df = read_input(spark, data_dir, table)
    is_before_cutoff = col("loaded_at") < timestamp_literal(cutoff)
    return raw_df.filter(is_before_cutoff), raw_df.filter(~is_before_cutoff)
