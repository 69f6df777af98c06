"""Approximate aggregations using fixed-size, mergeable sketches, for metrics that do not justify a full shuffle."""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_micros,
    when,
    xxhash64,
)

from placemart.functions.times import month_label, month_start, utc_date
from placemart.tables import Table

# 2**14 registers or entries per sketch give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# Each input task emits a sketch. Pre-merge them in this many buckets to avoid a single-task bottleneck.
MERGE_BUCKETS = 256

DAILY_SKETCHES = Table(
    "daily_review_sketches",
    "extracted_date date, staged_rows bigint, reviews binary, facilities binary",
    cluster_by=("extracted_date",),
)


def build_daily_sketches(staged_reviews: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the fetched reviews and facilities, one row per extraction date."""
    return staged_reviews.groupBy(utc_date("extracted_at").alias("extracted_date")).agg(
        count("*").alias("staged_rows"),
        hll_sketch_agg(_review_key(), SKETCH_BITS).alias("reviews"),
        hll_sketch_agg("facility_id", SKETCH_BITS).alias("facilities"),
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviews and facilities per day, per month and overall from ``build_daily_sketches`` output."""
    periods = daily_sketches.withColumn(
        "month", month_label(col("extracted_date"))
    ).selectExpr(
        "*",
        "stack(3, 'day', string(extracted_date), 'month', month, 'total', 'all') AS (grain, period)",
    )
    return periods.groupBy("grain", "period").agg(
        F.sum("staged_rows").alias("staged_rows"),
        hll_sketch_estimate(hll_union_agg("reviews")).alias("review_estimate"),
        hll_sketch_estimate(hll_union_agg("facilities")).alias("facility_estimate"),
    )


def estimate_key_overlap(legacy: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Return one row of estimated distinct review key counts for each input, their union and their intersection."""
    keys = legacy.selectExpr(
        "facility_id", "review_id", "true AS is_legacy"
    ).unionByName(
        staged_reviews.selectExpr("facility_id", "review_id", "false AS is_legacy")
    )
    is_legacy = col("is_legacy")
    has_complete_key = expr("facility_id IS NOT NULL AND review_id IS NOT NULL")
    partial_sketches = _group_by_merge_bucket(keys).agg(
        theta_sketch_agg(
            when(is_legacy & has_complete_key, _review_key()), SKETCH_BITS
        ).alias("legacy"),
        theta_sketch_agg(when(~is_legacy, _review_key()), SKETCH_BITS).alias("mart"),
        count_if(~has_complete_key).alias("incomplete"),
    )
    merged_sketches = partial_sketches.agg(
        *(
            theta_union_agg(side, SKETCH_BITS).alias(side)
            for side in ("legacy", "mart")
        ),
        expr("coalesce(sum(incomplete), 0) AS legacy_null_key_rows"),
    )
    legacy_size = theta_sketch_estimate("legacy")
    mart_size = theta_sketch_estimate("mart")
    intersection_size = theta_sketch_estimate(theta_intersection("legacy", "mart"))
    return merged_sketches.select(
        legacy_size.alias("legacy_estimate"),
        mart_size.alias("mart_estimate"),
        theta_sketch_estimate(theta_union("legacy", "mart", SKETCH_BITS)).alias(
            "union_estimate"
        ),
        least(intersection_size, legacy_size, mart_size).alias("shared_estimate"),
        "legacy_null_key_rows",
    )


def estimate_load_lag_percentiles(loads: DataFrame) -> DataFrame:
    """Return the approximate p50, p95, p99 and the maximum fetch-to-load lag in microseconds, per ``raw_table`` and month."""
    lag = unix_micros("loaded_at") - unix_micros("extracted_at")
    monthly_stats = loads.groupBy(
        "raw_table", month_start(utc_date("extracted_at")).alias("extracted_month")
    ).agg(
        count("*").alias("load_count"),
        percentile_approx(lag, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("lags"),
        F.max(lag).alias("max_lag"),
    )
    percentiles = ("lags[0] AS p50_lag", "lags[1] AS p95_lag", "lags[2] AS p99_lag")
    return monthly_stats.selectExpr(
        "raw_table", "extracted_month", "load_count", *percentiles, "max_lag"
    )


def find_hot_facilities(staged_reviews: DataFrame, min_share: float) -> DataFrame:
    """Return every facility with at least ``min_share`` of all rows, and none with less than ``0.8 * min_share``.

    A frequent-items sketch with m entries has an error of at most 3.5 / m of the row count. The sketch is sized
    for an error of ``min_share / 10``, and the threshold is lowered by that amount to avoid false negatives.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, got {min_share}")
    max_error = min_share / 10
    max_items_tracked = math.ceil(3.5 / max_error)
    k = math.ceil(1 / (min_share - 2 * max_error))
    partial_sketches = _group_by_merge_bucket(staged_reviews).agg(
        expr(f"approx_top_k_accumulate(facility_id, {max_items_tracked}) AS sketch"),
        count("*").alias("rows"),
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input produces no group to combine.
    top_k = partial_sketches.groupBy(lit(True)).agg(
        expr(f"{top_k_expr} AS top"), F.sum("rows").alias("total_rows")
    )
    candidates = top_k.selectExpr(
        "inline(top) AS (facility_id, count_estimate)", "total_rows"
    )
    return candidates.filter(
        col("count_estimate") >= col("total_rows") * (min_share - max_error)
    )


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS).groupBy("lane")


def _review_key() -> Column:
    return xxhash64("facility_id", "review_id")
