"""Test that the skew-safe operators return the same rows as the standard windows and joins they replace."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lag, lead, row_number, struct

from placemart.operators.relational import (
    get_latest_records,
    skew_safe_join,
    time_bucket,
    with_global_index,
    with_lag_and_lead,
    with_running_total,
)
from placemart.session import settings
from tests.support import (
    assert_same_rows,
    day,
    executed_plan,
    create_df,
    collect_sorted_tuples,
)


def time_ordered_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a hot key with many rows per time bucket, a sparse key and a single-row key."""
    rng = random.Random(1)
    row_counts = {"hot": 600, "cold": 5, "single": 1}
    rows = [
        (key, day(tick / 50_000), rng.randrange(3))
        for key, row_count in row_counts.items()
        for tick in rng.sample(range(9000), row_count)
    ]
    return create_df(spark, "key string, at timestamp, value bigint", rows)


def test_deduplication_takes_every_column_from_latest_record(spark):
    df = create_df(
        spark,
        "key string, version int, note string",
        [("a", 1, "old"), ("a", 2, None), (None, 1, "n")],
    )
    assert collect_sorted_tuples(
        get_latest_records(df, ["key"], ["version"], copies=count("*"))
    ) == [("a", 2, None, 2), (None, 1, "n", 1)]


def test_lag_and_lead_match_window_functions(events):
    row_struct = struct("at", "value")
    expected_df = events.withColumns(
        {
            "previous": lag(row_struct).over(time_ordered_window()),
            "next": lead(row_struct).over(time_ordered_window()),
        }
    )
    assert_same_rows(with_lag_and_lead(events, ["key"], "at", ["value"]), expected_df)


def test_running_total_matches_cumulative_window(events):
    actual_df = with_running_total(
        events, "total", col("value"), ["key"], "at", time_bucket("at")
    )
    assert_same_rows(
        actual_df,
        events.withColumn("total", F.sum("value").over(time_ordered_window())),
    )


def test_global_index_is_consecutive_across_partitions(spark, events):
    order = [desc("value"), asc("at"), asc("key")]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_global_index(events, "index", order)
    assert indexed_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        indexed_df,
        events.withColumn("index", row_number().over(Window.orderBy(*order))),
    )


def test_skew_safe_join_splits_skewed_partition_unlike_plain_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, skew_conf):
        plans = [
            executed_plan(
                joined_df.groupBy("key")
                .agg(F.max(col("value") - col("count")).alias("top"))
                .agg(F.max("top"))
            )
            for joined_df in (
                skew_safe_join(skewed_df, counts_df, ["key"]),
                skewed_df.join(counts_df, "key", "left"),
            )
        ]
    assert ["skew=true" in plan for plan in plans] == [True, False]
