"""Monitoring queries for feed health and fetch volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placemart.operators import coverage, monitoring, sketches
from placemart.operators.relational import union_all
from placemart.plans import upkeep
from placemart.queries import views
from placemart.sources.inputs import read_input, create_scratch_warehouse
from placemart.tables import RAW_REVIEWS, RAW_TABLES


def payload_parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that cannot be staged, and count all raw rows and elements by day and outcome."""
    return upkeep.audit_payload_coverage(
        create_scratch_warehouse(spark, data_dir, *RAW_TABLES.values())
    )


def profile_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating and date formats that parse to null, to show which are worth supporting."""
    return coverage.profile_unparseable_values(read_input(spark, data_dir, RAW_REVIEWS))


def find_damaged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose raw payload does not match its checksum, and flag those that need a replay."""
    return monitoring.find_checksum_mismatches(_read_all_loads(spark, data_dir))


def facility_fetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fetched reviews that were new per facility and month, to show where to fetch less often."""
    return monitoring.compute_fetch_yield(views.review_sightings(spark, data_dir))


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each review extract run's loads, first-seen reviews and contribution to the fact table."""
    return monitoring.summarize_run_contributions(
        read_input(spark, data_dir, RAW_REVIEWS),
        views.review_sightings(spark, data_dir),
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and JSON types by month to detect schema drift, such as renamed or retyped fields."""
    return monitoring.profile_schema_drift(views.payload_elements(spark, data_dir))


def orphan_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility ids in the fact tables that are missing from the dimension and would be dropped by inner joins."""
    reviews = views.reviews(spark, data_dir, only=())
    ranks = views.load_ranks(spark, data_dir, only=())
    return monitoring.find_orphan_ids(reviews, ranks, views.facilities(spark, data_dir))


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct review and facility counts per period."""
    return upkeep.update_daily_sketches(
        create_scratch_warehouse(spark), views.review_sightings(spark, data_dir)
    )


def approx_load_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between fetch and load, per raw table and month."""
    return sketches.estimate_load_lag_percentiles(_read_all_loads(spark, data_dir))


def approx_hot_facilities(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find facilities that each account for at least ``min_share`` of fetched reviews, and therefore of fetch cost."""
    return sketches.find_hot_facilities(
        views.review_sightings(spark, data_dir), min_share
    )


def _read_all_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_input(spark, data_dir, table).withColumn("raw_table", lit(table.name))
        for table in RAW_TABLES.values()
    )
