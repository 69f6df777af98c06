"""Streaming monitors for the raw feeds: hourly load metrics and low-rating alerts per facility."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from placemart.functions.times import month_start, utc_date, utc_hour
from placemart.operators.relational import get_latest_records, filter_by_keys, union_all
from placemart.operators.reports import LOW_RATINGS
from placemart.operators.staging import parse_reviews
from placemart.parameters import require_positive
from placemart.plans.incremental import upsert
from placemart.session import materialize_as_table
from placemart.sources.warehouse import Batch, Warehouse
from placemart.streaming.runner import start_stream
from placemart.tables import Partition, Table

LOAD_METRICS = Table(
    "load_metrics",
    """raw_table string, hour_start timestamp, load_count bigint, late_count bigint, empty_count bigint,
    payload_bytes bigint, last_loaded_at timestamp""",
    Partition.EXTRACTED_MONTH,
    cluster_by=("raw_table", "hour_start"),
    key=("raw_table", "hour_start"),
)
BAD_REVIEWS = Table(
    "bad_reviews",
    "facility_id string, review_month date, review_id string, first_seen_at timestamp",
    Partition.REVIEW_MONTH,
    cluster_by=("facility_id", "review_id"),
    key=("facility_id", "review_month", "review_id"),
)
LOW_RATING_ALERTS = Table(
    "low_rating_alerts",
    "facility_id string, review_month date, bad_review_count bigint, reached_at timestamp",
    Partition.REVIEW_MONTH,
    cluster_by=("facility_id",),
    key=("facility_id", "review_month"),
)


def monitor_loads(
    warehouse: Warehouse,
    raw_streams: Mapping[str, DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update ``load_metrics`` from streams of raw rows, keyed by table name.

    No watermark is set because loads can arrive weeks late; the state is one small row per table and hour.
    """
    loads_df = union_all(
        df.withColumn("raw_table", lit(table_name))
        for table_name, df in raw_streams.items()
    )
    metrics_df = loads_df.groupBy(
        "raw_table", utc_hour("extracted_at").alias("hour_start")
    ).agg(
        expr("count(*) AS load_count"),
        expr("count_if(loaded_at > extracted_at + INTERVAL 1 HOUR) AS late_count"),
        expr("count_if(coalesce(raw_payload, '') = '') AS empty_count"),
        expr("sum(coalesce(octet_length(raw_payload), 0)) AS payload_bytes"),
        expr("max(loaded_at) AS last_loaded_at"),
    )

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        # Counts increase monotonically, so the row with the highest load_count is the latest.
        updates_df = batch_df.withColumn(
            "extracted_month", month_start(utc_date("hour_start"))
        )
        upsert(
            warehouse,
            LOAD_METRICS,
            updates_df,
            lambda df: get_latest_records(df, LOAD_METRICS.key, ["load_count"]),
        )

    warehouse.create(LOAD_METRICS)
    return start_stream(
        warehouse,
        LOAD_METRICS.name,
        metrics_df,
        process_batch,
        trigger_interval,
        output_mode="update",
    )


def alert_on_low_ratings(
    warehouse: Warehouse,
    raw_df: DataFrame,
    threshold: int = 3,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per facility and month with at least ``threshold`` distinct low-rated reviews.

    ``bad_reviews`` records when each review was first extracted, so duplicates are counted once
    and later edits to a review never retract an alert.
    """
    require_positive(threshold=threshold)
    low_rated_df = parse_reviews(raw_df).filter(
        col("rating").isin(*LOW_RATINGS) & col("review_date").isNotNull()
    )
    bad_reviews_df = low_rated_df.withColumns(
        {
            "review_month": month_start(col("review_date")),
            "first_seen_at": col("extracted_at"),
        }
    )

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        batch_df = materialize_as_table(_aggregate_first_seen(batch_df))
        upsert(warehouse, BAD_REVIEWS, batch_df, _aggregate_first_seen)
        stored_df = warehouse.read_stored(
            BAD_REVIEWS, warehouse.partitions_of(BAD_REVIEWS, batch_df)
        )
        affected_df = filter_by_keys(
            stored_df,
            batch_df.select(*LOW_RATING_ALERTS.key).distinct(),
            LOW_RATING_ALERTS.key,
        )
        upsert(
            warehouse,
            LOW_RATING_ALERTS,
            _build_alerts(affected_df, threshold),
            _merge_alerts,
        )

    warehouse.create(LOW_RATING_ALERTS)
    return start_stream(
        warehouse,
        LOW_RATING_ALERTS.name,
        bad_reviews_df.select(*BAD_REVIEWS.columns),
        process_batch,
        trigger_interval,
    )


def _aggregate_first_seen(bad: DataFrame) -> DataFrame:
    return bad.groupBy(*BAD_REVIEWS.key).agg(
        F.min("first_seen_at").alias("first_seen_at")
    )


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge alerts by key. New data can only increase the count or move ``reached_at`` earlier."""
    agg_exprs = F.max("bad_review_count").alias("bad_review_count"), F.min(
        "reached_at"
    ).alias("reached_at")
    return alerts.groupBy(*LOW_RATING_ALERTS.key).agg(*agg_exprs)


def _build_alerts(bad_reviews_df: DataFrame, threshold: int) -> DataFrame:
    """Build alerts for groups that reach ``threshold``. Counts and top-N rows are both reduced before the shuffle."""
    group_cols = list(LOW_RATING_ALERTS.key)
    counts_df = bad_reviews_df.groupBy(*group_cols).agg(
        count("*").alias("bad_review_count")
    )
    ranked_df = bad_reviews_df.withColumn(
        "number",
        row_number().over(Window.partitionBy(*group_cols).orderBy("first_seen_at")),
    )
    reached_at_df = ranked_df.filter(col("number") == threshold).select(
        *group_cols, col("first_seen_at").alias("reached_at")
    )
    return counts_df.join(reached_at_df, group_cols)
