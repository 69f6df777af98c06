"""Streaming backfills. Each query streams its input table and returns the final persisted state.

``split_into`` splits a copy of the table into that many batches. Pass ``None`` to stream a directory of files in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placemart.operators.relational import union_all
from placemart.plans.incremental import (
    IncrementalMart,
    facility_mart,
    rank_mart,
    review_mart,
)
from placemart.queries import defaults
from placemart.sources.inputs import stream_input, create_scratch_warehouse
from placemart.sources.warehouse import Warehouse
from placemart.streaming import loading, marts, monitors
from placemart.tables import (
    BUCKET_OBJECTS,
    EXTRACT_FILES,
    RAW_FACILITIES,
    RAW_REVIEWS,
    RAW_SERP_RESPONSES,
    RAW_TABLES,
)

NUM_BATCHES = 3


def stream_land_files(
    spark: SparkSession,
    data_dir: str,
    bucket_uri: str = defaults.BUCKET_URI,
    split_into: int | None = NUM_BATCHES,
) -> DataFrame:
    """Land all valid extractor files, and return the raw rows with their source file."""
    warehouse = create_scratch_warehouse(spark)
    files = stream_input(spark, data_dir, EXTRACT_FILES, split_into)
    loading.land_arriving_files(warehouse, files, bucket_uri).awaitTermination()
    return _read_raw_tables(warehouse).selectExpr(
        "origin AS source_file", *RAW_REVIEWS.columns
    )


def stream_load_raw_objects(
    spark: SparkSession, data_dir: str, split_into: int | None = NUM_BATCHES
) -> DataFrame:
    """Load all payloads matched to a manifest, and return the raw rows with their manifest URI and target table."""
    warehouse = create_scratch_warehouse(spark)
    objects = stream_input(spark, data_dir, BUCKET_OBJECTS, split_into)
    loading.load_arriving_objects(warehouse, objects).awaitTermination()
    return _read_raw_tables(warehouse).selectExpr(
        "origin AS manifest_uri", "target_table", *RAW_REVIEWS.columns
    )


def stream_fact_reviews(
    spark: SparkSession, data_dir: str, split_into: int | None = NUM_BATCHES
) -> DataFrame:
    """Build the review fact with streaming upserts. The result matches a full rebuild."""
    mart = review_mart(create_scratch_warehouse(spark))
    return _stream_into_mart(
        mart, stream_input(spark, data_dir, RAW_REVIEWS, split_into)
    )


def stream_dim_facilities(
    spark: SparkSession, data_dir: str, split_into: int | None = NUM_BATCHES
) -> DataFrame:
    """Build the facility dimension with streaming upserts. The result matches a full rebuild."""
    mart = facility_mart(create_scratch_warehouse(spark))
    return _stream_into_mart(
        mart, stream_input(spark, data_dir, RAW_FACILITIES, split_into)
    )


def stream_relevance_ranks(
    spark: SparkSession,
    data_dir: str,
    rank_limit: int = defaults.RANK_LIMIT,
    split_into: int | None = NUM_BATCHES,
) -> DataFrame:
    """Build the rank fact up to ``rank_limit`` with streaming upserts. The result matches a full rebuild."""
    mart = rank_mart(create_scratch_warehouse(spark), rank_limit)
    return _stream_into_mart(
        mart, stream_input(spark, data_dir, RAW_SERP_RESPONSES, split_into)
    )


def stream_load_monitor(
    spark: SparkSession, data_dir: str, split_into: int | None = NUM_BATCHES
) -> DataFrame:
    """Compute load count, volume and lateness metrics for the three raw feeds, per extraction hour."""
    warehouse = create_scratch_warehouse(spark)
    feeds = {
        table.name: stream_input(spark, data_dir, table, split_into)
        for table in RAW_TABLES.values()
    }
    monitors.monitor_loads(warehouse, feeds).awaitTermination()
    return warehouse.read(monitors.LOAD_METRICS)


def stream_low_rating_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 3,
    split_into: int | None = NUM_BATCHES,
) -> DataFrame:
    """Return one alert per facility and month with at least ``threshold`` low ratings, and when it was triggered."""
    warehouse = create_scratch_warehouse(spark)
    raw_stream = stream_input(spark, data_dir, RAW_REVIEWS, split_into)
    monitors.alert_on_low_ratings(warehouse, raw_stream, threshold).awaitTermination()
    return warehouse.read(monitors.LOW_RATING_ALERTS)


def _stream_into_mart(mart: IncrementalMart, raw_stream: DataFrame) -> DataFrame:
    marts.start_mart_upserts(mart, raw_stream).awaitTermination()
    return mart.warehouse.read(mart.table)


def _read_raw_tables(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read_stored(table).withColumn("target_table", lit(table.name))
        for table in RAW_TABLES.values()
    )
