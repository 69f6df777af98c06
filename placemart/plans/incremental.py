"""Incrementally update tables from new raw rows, with write cost proportional to the batch size."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from placemart.functions.times import timestamp_literal
from placemart.operators import marts, staging
from placemart.operators.payloads import filter_by_kind
from placemart.operators.relational import union_all
from placemart.parameters import require_positive
from placemart.session import materialize, materialize_as_table
from placemart.sources.warehouse import Warehouse
from placemart.tables import (
    DIM_FACILITIES,
    FACT_RANKS,
    FACT_REVIEWS,
    RANKS_BEYOND_LIMIT,
    RAW_REVIEWS,
    REVIEWS,
    STAGED_REVIEWS,
    Table,
)

Transform = Callable[[DataFrame], DataFrame]
PartitionFilters = Mapping[Table, Column]

# Compact a table's affected partitions after this many batches with changes, to keep reads fast.
BATCHES_PER_COMPACTION = 24


@dataclass(frozen=True)
class IncrementalMart:
    """A mart that is updated incrementally from new raw rows and stays equivalent to a full rebuild.

    ``build`` transforms raw rows into mart rows. ``combine`` and ``shelves`` are passed to ``upsert`` as
    ``combine`` and ``target_filters``.
    """

    warehouse: Warehouse
    table: Table
    build: Transform
    combine: Transform
    shelves: PartitionFilters | None = None

    def merge(
        self, new_raw: DataFrame, batches_per_rewrite: int = BATCHES_PER_COMPACTION
    ) -> None:
        """Upsert raw rows. Replaying the same rows or merging an older, late-arriving extract writes no rows."""
        require_positive(batches_per_rewrite=batches_per_rewrite)
        self.warehouse.create(self.table)
        incoming = self.build(new_raw)
        base_version = self.warehouse.version(self.table)
        if self.shelves or base_version.has_files:
            upsert(
                self.warehouse,
                self.table,
                incoming,
                self.combine,
                self.shelves,
                batches_per_rewrite,
            )
        else:
            # The initial load has no existing rows to merge with, so it does not need to be materialized first.
            self.warehouse.replace(self.table, incoming, base=base_version)


def review_mart(warehouse: Warehouse) -> IncrementalMart:
    """Return the incremental mart for the review fact table. A review whose date changes moves to its new partition."""
    return IncrementalMart(
        warehouse,
        FACT_REVIEWS,
        marts.reviews_from_raw,
        partial(marts.fact_reviews, also=["shelf"]),
    )


def facility_mart(warehouse: Warehouse) -> IncrementalMart:
    """Return the incremental mart for the facility dimension.

    A late-arriving record can change a facility's first-seen time, but not its attributes.
    """
    return IncrementalMart(
        warehouse, DIM_FACILITIES, marts.facilities_from_raw, marts.dim_facilities
    )


def rank_mart(warehouse: Warehouse, rank_limit: int | None = None) -> IncrementalMart:
    """Return the incremental mart for the rank fact table. A review is deleted once its latest rank exceeds the limit.

    Use the ``rank_limit`` that the table was built with; changing it requires a full rebuild.
    """
    within_limit = marts.within_rank_limit(rank_limit)
    target_filters = {RANKS_BEYOND_LIMIT: ~within_limit, FACT_RANKS: within_limit}
    return IncrementalMart(
        warehouse, FACT_RANKS, marts.ranks_from_raw, marts.fact_ranks, target_filters
    )


def upsert(
    warehouse: Warehouse,
    table: Table,
    incoming: DataFrame,
    combine: Transform,
    target_filters: PartitionFilters | None = None,
    batches_per_rewrite: int = BATCHES_PER_COMPACTION,
) -> None:
    """Merge rows with unique keys into a table, writing only the changed rows.

    ``combine`` reduces the existing and incoming rows to one per key. It must be insensitive to row order and
    duplicates, which makes an interrupted merge safe to retry. ``target_filters`` routes rows by predicate to
    multiple tables with the same layout. The table is scanned for the incoming keys, but not shuffled.

    Rows passed to ``combine`` have a ``shelf`` column naming their source table, which is null for incoming rows.
    If ``combine`` selects one whole row per key and prefers the existing row on ties, it should preserve that
    column to avoid a join with the existing rows.
    """
    require_positive(batches_per_rewrite=batches_per_rewrite)
    target_filters = target_filters or {table: lit(True)}
    warehouse.create(*target_filters)
    base_versions = {target: warehouse.version(target) for target in target_filters}
    incoming = materialize_as_table(
        warehouse.with_partition(table, incoming).selectExpr(*table.stored_fields)
    )
    if not any(version.has_files for version in base_versions.values()):
        for target, predicate in target_filters.items():
            warehouse.replace(
                target, incoming.filter(predicate), base=base_versions[target]
            )
        return

    def merge_with_incoming(existing: DataFrame) -> DataFrame:
        # Keys are unique on each side, so there is nothing to pre-aggregate before the shuffle.
        candidates = existing.unionByName(
            incoming, allowMissingColumns=True
        ).repartition(*table.key)
        return warehouse.with_partition(table, combine(candidates))

    matched_rows = union_all(
        warehouse.read_keys(target, incoming).withColumn("shelf", lit(target.name))
        for target in target_filters
    )
    merged_rows = merge_with_incoming(matched_rows)
    if len(target_filters) > 1 or "shelf" not in merged_rows.columns:
        # Changes cannot be detected from the merged rows alone, so materialize the matched rows for reuse.
        matched_rows = materialize_as_table(matched_rows)
        merged_rows = merge_with_incoming(matched_rows).drop("shelf")
    for target, predicate in target_filters.items():
        changes = _get_changed_rows(
            table,
            matched_rows.filter(col("shelf") == target.name),
            merged_rows.withColumn("deleted", ~predicate),
        )
        warehouse.change(target, changes, base_versions[target])
    for target in target_filters:
        if len(warehouse.version(target).changes) >= batches_per_rewrite:
            warehouse.fold_changes(target)


def restage_days(warehouse: Warehouse, loaded_since: datetime) -> DataFrame:
    """Rebuild the staging partitions for extraction dates with reviews loaded at or after ``loaded_since``.

    Returns each date's staged row counts before and after, and whether it was rewritten.
    """
    warehouse.create(STAGED_REVIEWS)
    loads_by_day = filter_by_kind(warehouse.read_stored(RAW_REVIEWS), REVIEWS).groupBy(
        "extracted_date"
    )
    days = materialize(
        loads_by_day.agg(
            (F.max("loaded_at") >= timestamp_literal(loaded_since)).alias("rewritten")
        )
    )
    affected_partitions = warehouse.partitions_of(
        STAGED_REVIEWS, days.filter("rewritten")
    )
    counts_before = _count_rows_per_day(warehouse, "rows_before")
    if affected_partitions:
        staged_reviews = staging.parse_reviews(
            warehouse.read_stored(RAW_REVIEWS, affected_partitions)
        )
        warehouse.replace_partitions(
            STAGED_REVIEWS, staged_reviews, affected_partitions
        )
    counts_after = _count_rows_per_day(warehouse, "rows_after")
    daily_counts = days.join(counts_before, "extracted_date", "left").join(
        counts_after, "extracted_date", "left"
    )
    return daily_counts.fillna(0).select(
        "extracted_date", "rows_before", "rows_after", "rewritten"
    )


def _get_changed_rows(
    table: Table, existing: DataFrame, merged_rows: DataFrame
) -> DataFrame:
    """Return the merged rows that are new or updated, plus those marked ``deleted`` whose key has an existing row."""
    if "shelf" in merged_rows.columns:
        return merged_rows.filter("shelf IS NULL")
    row_struct = struct(*table.all_columns)
    joined = merged_rows.join(
        existing.select(*table.key, row_struct.alias("before")), list(table.key), "left"
    )
    return joined.filter(~when(~col("deleted"), row_struct).eqNullSafe(col("before")))


def _count_rows_per_day(warehouse: Warehouse, count_column: str) -> DataFrame:
    return (
        warehouse.read_stored(STAGED_REVIEWS)
        .groupBy("extracted_date")
        .agg(count("*").alias(count_column))
    )
