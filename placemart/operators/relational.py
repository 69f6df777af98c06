"""Skew-tolerant aggregation, join, window and row-numbering operators."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from placemart.functions.rules import nested_literal
from placemart.functions.times import period_number
from placemart.session import materialize

# Each key's rows are split into time buckets of this length so that separate tasks can sort them.
TIME_BUCKET_SECONDS = 600

# Maximum number of hash buckets that the prefilter broadcasts.
_PREFILTER_SLOTS = 2**22

# monotonically_increasing_id() stores the row number in these low bits and the partition id in the upper bits.
_ROW_BITS = 33


def union_all(dataframes: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dataframes)


def with_column_evaluated_once(
    rows: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would
    reparse a document for each reference. A generator blocks this predicate pushdown.
    """
    return rows.select("*", explode(array(value)).alias(output_col))


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row that sorts last by ``order`` for each key, plus aggregates over all the key's rows.

    Partial aggregation means that each task shuffles at most one row per key.
    """
    value_cols = [
        name for name in rows.columns if name not in {*keys, *order, *aggregates}
    ]
    latest_record = expr(f"max(struct({', '.join([*order, *value_cols])})) AS winner")
    grouped = rows.groupBy(*keys).agg(
        latest_record, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.selectExpr(*keys, "winner.*", *aggregates)


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key. The join is null-safe.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. Neither holds next to an aggregation on
    the same key. Wrapping the join key in a struct satisfies both conditions.
    """
    join_key = expr(f"struct({', '.join(keys)})")
    right = lookup.withColumn("packed_key", join_key).drop(*keys)
    return (
        rows.withColumn("packed_key", join_key)
        .join(right, "packed_key", how)
        .drop("packed_key")
    )


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``lookup`` without shuffling them. The result may include false positives.

    Use this before a join that would shuffle a wide table to match only a few keys. Keys are hashed into a
    fixed number of buckets, so the broadcast size is bounded regardless of the number of keys.
    """
    bucket = pmod(xxhash64(*keys), lit(_PREFILTER_SLOTS))
    lookup_buckets = broadcast(lookup.select(bucket.alias("wanted_slot")).distinct())
    return rows.join(lookup_buckets, bucket == col("wanted_slot"), "left_semi")


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the ``rows`` whose key is in ``lookup``, prefiltering to reduce the shuffle."""
    return skew_safe_join(
        prefilter_by_keys(rows, lookup, keys), lookup.select(*keys), keys, "left_semi"
    )


def time_bucket(time_col: str) -> Column:
    """Return the time bucket number for a timestamp."""
    return period_number(time_col, TIME_BUCKET_SECONDS)


def with_lag_and_lead(
    rows: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the timestamp and values of the key's adjacent rows.

    Timestamps must be unique within a key. To avoid processing a key's full history in one task, lag and lead
    are first computed within each time bucket, then across buckets using only each bucket's first and last row.
    """
    row = struct(time_col, *value_cols)
    bucket_window = Window.partitionBy(*keys, "span").orderBy(time_col)
    bucketed = rows.withColumn("span", time_bucket(time_col)).withColumns(
        {
            "previous": lag(row).over(bucket_window),
            "next": lead(row).over(bucket_window),
        }
    )
    interior_bucket = when(
        col("previous").isNotNull() & col("next").isNotNull(), col("span")
    )
    boundary_window = Window.partitionBy(*keys, "settled_span").orderBy(time_col)
    filled = bucketed.withColumn("settled_span", interior_bucket).withColumns(
        {
            "previous": coalesce("previous", lag(row).over(boundary_window)),
            "next": coalesce("next", lead(row).over(boundary_window)),
        }
    )
    return filled.drop("span", "settled_span")


def with_running_total(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: str,
    bucket: Column,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, up to and including the current row.

    ``bucket`` partitions a key's rows and must be non-decreasing in ``order``. Each bucket is summed
    independently, so the per-key window processes only one total per bucket.
    """
    bucketed = materialize(rows.withColumns({"span": bucket, "addend": value}))
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = bucketed.groupBy(*keys, "span").agg(F.sum("addend").alias("total"))
    offsets = totals.select(
        *keys,
        "span",
        coalesce(F.sum("total").over(offset_window), lit(0)).alias("carried"),
    )
    running_window = (
        Window.partitionBy(*keys, "span")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = bucketed.join(offsets, [*keys, "span"]).withColumn(
        output_col, F.sum("addend").over(running_window) + col("carried")
    )
    return summed.drop("span", "addend", "carried")


def with_global_index(
    rows: DataFrame, output_col: str, order: Sequence[Column]
) -> DataFrame:
    """Add a 1-based global row number following a total ordering, without moving all rows to one partition.

    Rows are numbered within each partition after a distributed sort, and partition sizes provide the offsets.
    """
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn("place", monotonically_increasing_id())
    )
    partition_id = shiftright("place", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    index = nested_literal(offsets, "array<bigint>")[partition_id] + col("place") % (
        1 << _ROW_BITS
    )
    return sorted_rows.withColumn(output_col, index).drop("place")
